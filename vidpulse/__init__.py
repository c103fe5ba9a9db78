"""vidpulse: live-video platform analytics on Spark.

Turns the platform's record logs (video frames, stream metrics, chat) and its
event logs (viewer sockets, producer control) into validated tables and live
results.  Every operator is a ``DataFrame -> DataFrame`` function built from
Spark SQL expressions; Python runs on executors only to decode the
producers' compressed chunks, to classify JSON exactly as the platform's
Python services do, and inside the stateful streaming operators.

Subpackages:

* ``sources``   -- table and stream readers, the chunk codec, idempotent sinks
* ``functions`` -- column expressions shared by batch and streaming jobs
* ``operators`` -- frame, viewer, metrics, chat and producer operators
* ``plans``     -- whole jobs over a folder of tables, one per report
* ``streaming`` -- Structured Streaming versions of the live jobs
"""

from vidpulse.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]

"""Jobs that join several logs over time: each takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vidpulse.operators import spans as sp
from vidpulse.plans import chat, control, video
from vidpulse.session import materialize


def viewer_experience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each viewer got from joining a stream: first picture, frames, latency and freezes."""
    return sp.viewer_experience(video.frames(spark, tables_dir, reuse=True), video.presence(spark, tables_dir))


def broadcast_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every broadcast with its frames, latency, stalls, audience and chat."""
    return sp.broadcast_report(
        materialize(control.broadcast_control(spark, tables_dir)), video.frames(spark, tables_dir, reuse=True),
        video.presence(spark, tables_dir), chat.chat_writer(spark, tables_dir))


def chat_video_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each chat message with the frame its stream was showing when it was sent."""
    return sp.chat_video_sync(materialize(chat.chat_writer(spark, tables_dir)), video.frames(spark, tables_dir, reuse=True))


def global_viewer_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each frame is taken if frames wait while nobody watches any stream."""
    return sp.global_viewer_gate(video.frames(spark, tables_dir, reuse=True), video.presence(spark, tables_dir))

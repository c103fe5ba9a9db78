import os

import pytest

from vidpulse.session import finish, materialize


def test_a_finished_step_leaves_only_its_result(spark):
    made = []

    def step():
        made.append(materialize(spark.range(5), "half-way"))
        return made[0].where("id > 2")

    result = finish(spark, step, "step")
    assert sorted(r.id for r in result.collect()) == [3, 4]
    half_way = made[0].inputFiles()[0].removeprefix("file:").rpartition("/")[0]
    assert not os.path.exists(half_way)
    kept = finish(spark, lambda: finish(spark, lambda: spark.range(2), "inner").where("id = 1"), "outer")
    assert [r.id for r in kept.collect()] == [1]


def test_a_failed_step_leaves_no_copy(spark):
    made = []

    def step():
        made.append(materialize(spark.range(5), "half-way").inputFiles()[0])
        raise ValueError("made up for the test")

    with pytest.raises(ValueError):
        finish(spark, step)
    assert not os.path.exists(made[0].removeprefix("file:"))

import pytest

from starmart.session import run_jobs


def test_run_jobs_returns_results_by_name():
    assert run_jobs({"a": lambda: 1, "b": lambda: 2, "c": lambda: 3}) == {"a": 1, "b": 2, "c": 3}


def test_run_jobs_finishes_the_others_before_raising():
    finished = []

    def ok(name):
        finished.append(name)
        return name

    def fail():
        raise RuntimeError("stop")

    with pytest.raises(RuntimeError, match="stop"):
        run_jobs({"x": lambda: ok("x"), "boom": fail, "y": lambda: ok("y")})
    assert sorted(finished) == ["x", "y"]

"""Fault injection helpers that crash a job after each commit to test recovery."""

import threading

import pytest
from pyspark.errors import StreamingQueryException

from shoptrail.sources.tables import Table


class SimulatedCrash(Exception):
    pass


def run_with_crashes(job):
    """Rerun `job` until it completes, simulating a crash after each new commit. Return the number of crashes."""
    original_commit = Table._commit
    lock = threading.Lock()
    crashed = threading.Event()

    def commit_and_crash(table, rows, mode, label):
        with lock:
            if table.has(label):
                return
            if not crashed.is_set():
                original_commit(table, rows, mode, label)
                crashed.set()
        raise SimulatedCrash

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "_commit", commit_and_crash)
        for n_crashes in range(40):
            crashed.clear()
            try:
                job()
                return n_crashes
            except (SimulatedCrash, StreamingQueryException):
                if not crashed.is_set():
                    raise
    pytest.fail("the job repeats its commits instead of carrying on")

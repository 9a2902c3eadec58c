"""Submit independent Spark jobs side by side from driver threads.

Spark schedules jobs from several threads of one session concurrently, so
writes that do not depend on each other (the seven extract tables, the tables
of one level of the foreign-key graph) overlap instead of queueing, and small
jobs do not leave executors idle. Each task must write to its own folder.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

MAX_CONCURRENT_JOBS = 8


def run_all(tasks: dict, max_workers: int = MAX_CONCURRENT_JOBS) -> dict:
    """Run ``{name: callable}`` concurrently; return ``{name: result}``, raising the first error."""
    if len(tasks) <= 1:
        return {name: fn() for name, fn in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}

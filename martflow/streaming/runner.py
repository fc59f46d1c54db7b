"""Start a streaming query, run it to the end of the available input, and stop.

``availableNow`` processes everything that has landed in (possibly several)
micro-batches and then stops; the checkpoint records the committed source
positions, so the next run resumes where this one ended.  A long-running
deployment uses ``processing_time`` instead.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from contextvars import ContextVar
from threading import Event

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

#: The queries that the jobs of one ``run_together`` have started.
_started: ContextVar[list[StreamingQuery] | None] = ContextVar("started", default=None)


def start(writer: DataStreamWriter, checkpoint: str, name: str | None = None, path: str | None = None,
          processing_time: str | None = None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    query = writer.start(path) if path else writer.start()
    if (together := _started.get()) is not None:
        together.append(query)
    return query


def run(writer: DataStreamWriter, checkpoint: str, name: str | None = None, path: str | None = None,
        processing_time: str | None = None) -> StreamingQuery:
    """Run a query until it ends, and re-raise its failure if any.

    It ends with the available input or, with a ``processing_time`` trigger, when it is stopped.
    """
    q = start(writer, checkpoint, name, path, processing_time)
    q.awaitTermination()
    if q.exception():
        raise q.exception()
    return q


def for_each_batch(stream: DataFrame | DataStreamWriter, fn) -> DataStreamWriter:
    """A writer that hands every micro-batch and its id to ``fn(batch_df, batch_id)``."""
    writer = stream.writeStream if isinstance(stream, DataFrame) else stream
    return writer.foreachBatch(fn)


def run_together(jobs: Sequence[Callable[[], object]], stop: Event, check_seconds: float = 0.5) -> None:
    """Run several jobs at the same time, each in a thread of its own, until all end or ``stop`` is set.

    A failure of one job stops the others and is raised.  Only queries that these jobs started are stopped; their
    checkpoints let them go on later.
    """
    queries: list[StreamingQuery] = []

    def follow(job: Callable[[], object]) -> None:
        _started.set(queries)
        try:
            job()
        finally:
            _started.set(None)

    with ThreadPoolExecutor(len(jobs)) as pool:
        running = [pool.submit(follow, job) for job in jobs]
        while not all(f.done() for f in running):
            done, _ = wait(running, timeout=check_seconds, return_when=FIRST_EXCEPTION)
            if stop.is_set() or any(f.exception() for f in done):
                for query in list(queries):
                    query.stop()
    for f in running:
        f.result()

"""SparkSession helpers and default configuration tuned for these jobs. The jobs also run on any other session."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from threading import Lock
from typing import TypeVar
from zipfile import ZipFile

from pyspark import SparkFiles, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A streaming micro-batch uses more generated classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming state is never evicted, so keep it off-heap in RocksDB.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}
# Tree training runs hundreds of short Python stages, and over TCP each waits on a delayed ACK. Unix domain sockets
# are not enabled on clusters, where container paths can exceed the socket path length limit.
LOCAL_SETTINGS = {"spark.python.unix.domain.socket.enabled": "true"}

_ship_package_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    local_conf = LOCAL_SETTINGS if master and is_local(master) else {}
    builder = SparkSession.builder.appName("slipcast").config(
        map={**SETTINGS, **local_conf, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def is_local(master: str) -> bool:
    """Return whether the master URL denotes local mode (a single JVM)."""
    return master.split("[")[0] == "local"


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors so tasks can import it without installing it. Repeated calls are no-ops."""
    package_dir = Path(__file__).parent
    archive = Path(
        SparkFiles.getRootDirectory(), "outgoing", f"{package_dir.name}-sources.zip"
    )
    with _ship_package_lock:
        # A package that is not a directory was supplied via --py-files, so the executors already have it.
        if archive.exists() or not package_dir.is_dir():
            return
        archive.parent.mkdir(parents=True, exist_ok=True)
        with ZipFile(archive, "w") as zip_file:
            for module in package_dir.rglob("*.py"):
                zip_file.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        spark.sparkContext.addPyFile(str(archive))


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to a small number of items in a thread pool, so that their short stages share the cluster."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run a few independent steps concurrently and return their results in order."""
    return map_concurrently(spark, lambda step: step(), steps)

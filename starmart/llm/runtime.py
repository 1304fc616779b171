"""Running Arrow functions on the executors, and storing the steps of a long job."""

import io
import zipfile
from collections.abc import Callable
from contextlib import AbstractContextManager, ExitStack, suppress
from functools import cache, partial
from importlib import resources
from importlib.resources.abc import Traversable

import pyarrow as pa
from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.files import Location
from starmart.scratch import pin, pinned, new_scratch_path
from starmart.session import temporary_setting

# The arrays made from a batch of texts take up to forty times its size.
_ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_MAX_BATCH_BYTES = "4m"


def prepare_workers(spark: SparkSession) -> None:
    """Send this library to the executors, and keep Arrow batches small unless the caller chose."""
    if spark.conf.get(_ARROW_BATCH_CONFIG_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_CONFIG_KEY, _ARROW_MAX_BATCH_BYTES)
    _ship_library(spark)


def make_batch_udf(
    function: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """A column function that applies ``function`` to Arrow arrays, a batch of rows at a time.

    It is declared nondeterministic only so that Spark does not repeat it for each use of a result.
    """
    prepare_workers(SparkSession.active())

    def apply(*columns: pa.Array) -> pa.Array:
        result = function(*columns)
        pa.default_memory_pool().release_unused()
        return result

    apply.__name__ = function.__name__
    return F.arrow_udf(apply, return_type).asNondeterministic()


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this block a query gives up its shuffle files as soon as it has finished."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    return temporary_setting(spark, setting, "true")


def release_memory(spark: SparkSession) -> None:
    """Hand the memory that this process and its JVM have freed back to the system.

    Their allocators otherwise keep what each step took at its peak, which adds up over a long job
    and counts against a container's limit. A JVM that lacks the command is left as it is.
    """
    pa.default_memory_pool().release_unused()
    with suppress(Py4JError):
        _get_native_heap_trimmer(spark)()


def store(df: DataFrame, label: str) -> DataFrame:
    """Keep ``df`` in the cluster's shared folder until the application ends."""
    release_memory(df.sparkSession)
    with eager_shuffle_cleanup(df.sparkSession):
        return pin(df, label)


class Steps(ExitStack):
    """Intermediate tables in the cluster's shared folder, removed when the ``with`` block ends."""

    def store(self, df: DataFrame, label: str) -> DataFrame:
        """Compute ``df`` once and return the stored rows, which outlive any executor."""
        release_memory(df.sparkSession)
        with eager_shuffle_cleanup(df.sparkSession):
            return self.enter_context(pinned(df, label))


@cache
def _get_native_heap_trimmer(spark: SparkSession) -> Callable[[], str]:
    """The JVM's command ``System.trim_native_heap``, which Py4J reaches only by its interface."""
    jvm = spark._jvm
    arguments = spark.sparkContext._gateway.new_array(jvm.Object, 4)
    arguments[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    arguments[1] = "systemTrimNativeHeap"
    methods = jvm.Class.forName("javax.management.MBeanServer").getMethods()
    invoke = next(method for method in methods if method.getName() == "invoke")
    beans = jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
    return partial(invoke.invoke, beans, arguments)


@cache
def _ship_library(spark: SparkSession) -> None:
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        _add_sources(archive, resources.files("starmart"), "starmart")
    target = Location(spark, new_scratch_path(spark, "library") + ".zip")
    target.write_bytes(content.getvalue())
    spark.sparkContext.addPyFile(target.uri)


def _add_sources(archive: zipfile.ZipFile, folder: Traversable, name: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{name}/{entry.name}")
        elif entry.name.endswith((".py", ".toml")):
            archive.writestr(f"{name}/{entry.name}", entry.read_bytes())

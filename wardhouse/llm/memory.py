"""Release freed memory to the operating system in long-running processes.

The C allocator retains freed memory. A session that plans and compiles hundreds of jobs accumulates hundreds of
megabytes of off-heap memory this way, which counts against the container's memory limit.
"""

import ctypes
import logging
import sys

import pyarrow as pa
from py4j.java_collections import JavaArray
from py4j.java_gateway import JavaGateway, get_java_class
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# HotSpot's MBean for `jcmd` diagnostic commands, and the operation name for `System.trim_native_heap`.
_COMMANDS = "com.sun.management:type=DiagnosticCommand"
TRIM_COMMAND = "systemTrimNativeHeap"
_INVOKE_PARAMETERS = [
    "javax.management.ObjectName",
    "java.lang.String",
    "[Ljava.lang.Object;",
    "[Ljava.lang.String;",
]

log = logging.getLogger(__name__)


def release_python_memory() -> None:
    """Release this Python process's freed memory to the operating system."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def release_session_memory(spark: SparkSession) -> None:
    """Release freed memory in the driver's Python process and JVM. The JVM is skipped if it lacks the trim command."""
    release_python_memory()
    gateway = spark.sparkContext._gateway
    java = gateway.jvm.java
    management = gateway.jvm.javax.management
    arguments = gateway.new_array(java.lang.Object, 4)
    arguments[0], arguments[1] = management.ObjectName(_COMMANDS), TRIM_COMMAND
    # Py4J cannot access the MBean server's implementation class, so look up the method on its public interface.
    invoke = get_java_class(management.MBeanServer).getMethod(
        "invoke", _java_class_array(gateway, _INVOKE_PARAMETERS)
    )
    try:
        log.debug(
            "%s",
            invoke.invoke(
                java.lang.management.ManagementFactory.getPlatformMBeanServer(),
                arguments,
            ),
        )
    except Py4JJavaError:
        log.debug("this JVM keeps its freed memory", exc_info=True)


def _java_class_array(gateway: JavaGateway, class_names: list[str]) -> JavaArray:
    classes = gateway.new_array(gateway.jvm.java.lang.Class, len(class_names))
    classes[:] = [gateway.jvm.java.lang.Class.forName(name) for name in class_names]
    return classes

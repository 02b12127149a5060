"""Keep the driver JVM within its memory limit across many query plans."""

import time

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

_last_trim = float("-inf")


def trim_native_memory(spark: SparkSession, min_interval: float = 2.0) -> bool:
    """Release the JVM's freed native memory to the OS, and return whether the trim ran.

    Query planning uses many short-lived threads and heavy JIT compilation, and the C allocator
    retains the memory that they free. This emulates ``-XX:TrimNativeHeapInterval`` for a session
    started without that flag. It is a no-op within ``min_interval`` seconds of the last trim,
    or on a JVM that lacks the command.
    """
    global _last_trim
    if time.monotonic() - _last_trim < min_interval:
        return False
    _last_trim = time.monotonic()
    gateway = spark.sparkContext._gateway
    java, management = gateway.jvm.java, gateway.jvm.javax.management
    arguments = gateway.new_array(java.lang.Object, 4)
    arguments[0] = management.ObjectName("com.sun.management:type=DiagnosticCommand")
    arguments[1] = "systemTrimNativeHeap"
    # Py4J can call platform MBeans only through their public interface.
    methods = java.lang.Class.forName(
        "javax.management.MBeanServer"
    ).getDeclaredMethods()
    invoke = next(method for method in methods if method.getName() == "invoke")
    try:
        invoke.invoke(
            java.lang.management.ManagementFactory.getPlatformMBeanServer(), arguments
        )
    except Py4JError:
        return False
    return True

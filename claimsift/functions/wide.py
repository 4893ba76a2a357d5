"""Code generation workaround for projections with many computed columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def without_whole_stage_codegen(value: Column) -> Column:
    """Wrap ``value`` in a no-op that excludes its ``select`` from whole-stage code generation.

    Spark fuses a projection into a single method, and the JVM does not JIT-compile methods over
    8,000 bytes, so they run several times slower. A projection containing a lambda, even a no-op,
    is split into small methods instead. Unlike ``spark.sql.codegen.hugeMethodLimit``, this
    requires no configuration in the caller's session.
    """
    return F.when(F.expr("exists(array(true), always -> always)"), value)

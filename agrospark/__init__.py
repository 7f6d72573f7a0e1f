"""Agro-weather and irrigation analytics on Spark.

The package turns landed weather responses, ground-station and soil records,
labelled training days, exported tree ensembles and device telemetry into
daily site tables, irrigation labels, model scores and live device decisions.
Every operator is a ``DataFrame -> DataFrame`` transformation; the ``plans``
package composes them into named jobs that take ``(spark, base_dir)``.
"""

__all__ = ["session"]

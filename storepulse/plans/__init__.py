"""Jobs of ``(spark, root)``: each reads the stored tables under ``root`` and
runs a report, check, table change, webhook flow or dashboard refresh."""

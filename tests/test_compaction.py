"""Compacted landing stores: the same lines in fewer and smaller files."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderlake.sources import compact_landing, read_landing_lines, write_landing


def test_compaction_keeps_every_line_in_fewer_bytes(spark, tmp_path):
    # the orders are made up for the test; some repeat, and some texts hold line ends and wide characters
    text = F.concat(F.lit("zoné\r\n"), (F.col("id") % 7).cast("string"))
    names = ["customer_id", "customer_email", "card_id", "status", "order_ts", "updated_at"]
    records = spark.range(3000).select((F.col("id") % 2500).cast("string").alias("order_id"), text.alias("zone"), F.lit(1.5).alias("amount"),
                                       *[F.when(F.col("id") % 3 > 0, F.lit(f"made-up {n}")).alias(n) for n in names],
                                       F.format_string("2025010%dT000000Z", F.col("id") % 2 + 1).alias("batch"))
    source, target = tmp_path / "landing", tmp_path / "compacted"
    write_landing(records, str(source), files_per_batch=3)
    compact_landing(spark, str(source), str(target), 2)

    def lines(root):
        return sorted(map(tuple, read_landing_lines(spark, str(root)).select("batch", "line").collect()))

    assert len(lines(source)) == 3000 and lines(target) == lines(source)
    assert all(len(list(folder.glob("part-*"))) <= 2 for folder in target.glob("batch=*"))
    size = [sum(f.stat().st_size for f in root.glob("batch=*/part-*")) for root in (source, target)]
    assert size[1] < size[0] / 3

"""Personal-data erasure across the layers.

A subject is one erasure request. A record belongs to a subject when its
``customer_id`` equals the subject's, or when its normalised email equals the
subject's email or the email of any landed record carrying the subject's
customer id (a corrupted record can lose its customer id but keep its email).

All matching is done with equi-joins (one on the id, one on the email); the
subject tables are deduplicated first, and adaptive execution broadcasts them
when their measured size allows, otherwise they are shuffled like any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import email_key


def _id_email(records: DataFrame) -> DataFrame:
    return records.select("customer_id", email_key("customer_email").alias("email"))


def subject_keys(requests: DataFrame, *records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(customer ids, normalised emails) to erase, over every request and the given landed records."""
    ids = requests.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    own = requests.select(email_key("customer_email").alias("email"))
    linked = [_id_email(r).join(ids, "customer_id", "left_semi").select("email") for r in records]
    emails = own
    for l in linked:
        emails = emails.unionByName(l)
    return ids, emails.where(F.col("email").isNotNull()).distinct()


def erase(records: DataFrame, ids: DataFrame, emails: DataFrame) -> DataFrame:
    """Records that belong to no subject, all columns, repeats kept."""
    keep = records.join(ids, "customer_id", "left_anti")
    keyed = keep.withColumn("_email", email_key("customer_email"))
    kept = keyed.join(emails.withColumnRenamed("email", "_email"), "_email", "left_anti")
    return kept.select(*records.columns)


def erase_lines(lines: DataFrame, parsed_ids: DataFrame, ids: DataFrame, emails: DataFrame) -> DataFrame:
    """Landing lines that belong to no subject; blank and corrupt lines are kept.

    ``parsed_ids`` carries each line's ``customer_id`` and ``customer_email``
    next to its original columns.
    """
    kept = erase(parsed_ids, ids, emails)
    return kept.select(*lines.columns)


def erasure_audit(requests: DataFrame, feed: DataFrame, landing_records: DataFrame) -> DataFrame:
    """Per request: matching feed rows and landing lines (0 when none).

    Records of both sources are first counted per (source, customer id,
    email) — a small table of identities — and only those counts are matched
    against the requests, by id and by email; a record matching one request
    both ways counts once.
    """
    req = requests.select("request_id", "customer_id", email_key("customer_email").alias("email"))
    ident = (_id_email(feed).withColumn("source", F.lit("feed"))
             .unionByName(_id_email(landing_records).withColumn("source", F.lit("landing")))
             .groupBy("source", "customer_id", "email").agg(F.count(F.lit(1)).alias("n")))
    req_ids = req.where(F.col("customer_id").isNotNull()).select("request_id", "customer_id")
    # Emails of each request: its own and those of records carrying its customer id.
    linked = req_ids.join(ident.select("customer_id", "email"), "customer_id").select("request_id", "email")
    req_emails = req.select("request_id", "email").unionByName(linked).where(F.col("email").isNotNull()).distinct()
    by_id = ident.join(req_ids, "customer_id").select("request_id", "source", "customer_id", "email", "n")
    by_email = ident.join(req_emails, "email").select("request_id", "source", "customer_id", "email", "n")
    matched = (by_id.unionByName(by_email).dropDuplicates(["request_id", "source", "customer_id", "email"])
               .groupBy("request_id")
               .agg(F.sum(F.when(F.col("source") == "feed", F.col("n"))).cast("bigint").alias("feed_rows"),
                    F.sum(F.when(F.col("source") == "landing", F.col("n"))).cast("bigint").alias("landing_lines")))
    out = requests.select("request_id").join(matched, "request_id", "left")
    return out.select("request_id", F.coalesce("feed_rows", F.lit(0)).alias("feed_rows"),
                      F.coalesce("landing_lines", F.lit(0)).alias("landing_lines"))

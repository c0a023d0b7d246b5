"""Detect credentials in text and classify them by their repository and owner counts.

A key from a tutorial is copied by many unrelated owners, while a leaked key appears under one owner, however
often it is repeated. Candidates are therefore detected by format, and their hashes are counted across the whole
corpus. Results and stored tables contain only hashes, never raw secrets. Only built-in Spark functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorloom.llm.documents import (
    document_key,
    select_keyed_rows,
    measured,
    text_or_empty,
)
from factorloom.llm.spans import find_spans
from factorloom.operators.salting import salted_join
from factorloom.sources.scratch import write_scratch_table

GENERIC_PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{14,}",
    "hex": r"[0-9a-f]{16,}",
}
# Tokens with a published prefix, JSON web tokens, bearer tokens, passwords in URLs and private keys.
FORMAT_PATTERNS = {
    "prefixed": r"(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|AIza)[A-Za-z0-9_-]{20,}",
    "jwt": r"eyJ(?<![A-Za-z0-9_-]eyJ)[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}",
    "bearer": r"Bearer [A-Za-z0-9+/_.=-]{20,}",
    "url": r"://[A-Za-z0-9._%-]++:[A-Za-z0-9._%+!$*=~-]{8,}+@",
    "private_key": r"-----BEGIN ([A-Z ]{0,20}PRIVATE KEY)-----[A-Za-z0-9+/=\s]++(?:-----END \1-----)?",
}
KINDS = (*GENERIC_PATTERNS, *FORMAT_PATTERNS)

MIN_ASSIGNED_CHARS = 12
# A value is treated as a placeholder if it contains a placeholder keyword or has at most four distinct characters.
PLACEHOLDER_PATTERN = r"(?i)example|placeholder|changeme|redacted|your[_-]|xxxxxx"
MAX_PLACEHOLDER_DISTINCT_CHARS = 4


def find_secrets(
    docs: DataFrame,
    *,
    repository: str = "doc_id",
    owner: str = "source",
    example_owners: int = 5,
) -> DataFrame:
    """Return one row per candidate span, with corpus-wide repository and owner counts and a `verdict`.

    `repository` and `owner` name the columns that identify a document's repository and owner. The verdict is
      * 'placeholder' if the value does not look like a credential,
      * 'example' if it appears under at least `example_owners` owners,
      * 'shared' if it has fewer owners but appears in more than one repository, and
      * 'private' if it appears in a single repository.
    The last two are flagged as `live`. The other columns are `document`, `doc_id`, `kind`, `start` and `end` (code
    points, end exclusive), `byte_start`, `byte_end`, `secret_hash`, `n_repositories` and `n_owners`.

    Null counts as one distinct owner or repository. Texts are never truncated, and null or empty text has no
    spans. Spans of different kinds may share a start offset. Duplicate rows are counted and reported once, null
    ids are kept, other columns are ignored, and empty input gives no rows.
    """
    candidates = write_scratch_table(
        _find_candidates(docs, docs[owner], docs[repository])
    )
    secret_counts = (
        candidates.groupBy("secret_hash", "owner")
        .agg(F.count_distinct(F.struct("repo")).alias("repositories"))
        .groupBy("secret_hash")
        .agg(
            F.sum("repositories").alias("n_repositories"),
            F.count("*").alias("n_owners"),
        )
    )
    verdict = (
        F.when(F.col("is_filler"), "placeholder")
        .when(F.col("n_owners") >= example_owners, "example")
        .when(F.col("n_repositories") > 1, "shared")
        .otherwise("private")
    )
    with_counts = salted_join(
        candidates.drop("owner", "repo").distinct(),
        secret_counts,
        ["secret_hash"],
        salt_by=["document"],
    )
    return with_counts.select(
        "document.doc_id",
        "*",
        verdict.alias("verdict"),
        verdict.isin("shared", "private").alias("live"),
    ).drop("is_filler")


def redact_secrets(
    docs: DataFrame,
    secrets: DataFrame,
    mask: str = "[REDACTED]",
    length_column: str | None = None,
) -> DataFrame:
    """Replace each live span from `find_secrets` with `mask`, preserving all document columns.

    Overlapping or adjacent spans are merged into one mask. If given, `length_column` is updated for redacted texts.
    All other rows, including those with null text, are unchanged.
    """
    preceding_window = (
        Window.partitionBy("document")
        .orderBy("byte_start", "kind")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_range = F.struct(
        F.coalesce("covered", F.lit(0)).alias("start"), F.col("byte_start").alias("end")
    )
    starts_new_mask = F.col("covered").isNull() | (
        F.col("byte_start") > F.col("covered")
    )
    unmasked_ranges = (
        secrets.filter("live")
        .withColumn("covered", F.max("byte_end").over(preceding_window))
        .groupBy("document")
        .agg(
            F.sort_array(F.collect_list(F.when(starts_new_mask, gap_range))).alias(
                "kept"
            ),
            F.max("byte_end").alias("tail"),
        )
    )
    # Slice as binary: byte offsets resolve in constant time, whereas every string slice would scan from the start.
    keyed_rows = select_keyed_rows(docs).withColumn(
        "bytes", F.col("row.text").cast("binary")
    )
    unmasked_parts = F.expr(
        "array_append(transform(kept, part -> string(substring(bytes, part.start + 1, part.end - part.start))),"
        " string(substring(bytes, tail + 1)))"
    )
    joined = keyed_rows.join(measured(unmasked_ranges), "document", "left").withColumn(
        "masked", F.array_join(unmasked_parts, mask)
    )
    row = F.col("row").withField("text", F.coalesce("masked", "row.text"))
    if length_column:
        row = row.withField(
            length_column, F.coalesce(F.length("masked"), F.col("row")[length_column])
        )
    return joined.select(row.alias("row")).select("row.*")


def _find_candidates(docs: DataFrame, owner: Column, repository: Column) -> DataFrame:
    """Return each span once per `owner` and `repo` of its document. Both are part of the key, so texts are read once."""
    composite_key = F.struct(
        document_key().alias("document"), owner.alias("owner"), repository.alias("repo")
    )
    texts = docs.select(composite_key.alias("document"), text_or_empty().alias("text"))
    is_assignment = F.col("kind") == "assign"
    secret = F.when(
        is_assignment, F.regexp_extract("value", GENERIC_PATTERNS["assign"], 1)
    ).otherwise(F.col("value"))
    return (
        find_spans(texts, {**GENERIC_PATTERNS, **FORMAT_PATTERNS})
        .withColumn("secret", secret)
        .filter(~is_assignment | (F.length("secret") >= MIN_ASSIGNED_CHARS))
        .withColumns(
            {
                "secret_hash": F.sha2("secret", 256),
                "is_filler": _is_placeholder(F.col("secret")),
            }
        )
        .selectExpr("document.*", "* EXCEPT (document, value, secret, before)")
    )


def _is_placeholder(secret: Column) -> Column:
    return secret.rlike(PLACEHOLDER_PATTERN) | (
        F.size(F.array_distinct(F.split(secret, ""))) <= MAX_PLACEHOLDER_DISTINCT_CHARS
    )

"""Secret scans with a ledger of what has been scanned.

Every version of every document is addressed by its content, as in a version
control system: a blob is a distinct text, named by its SHA-256 digest. The
ledger records which rules, in which version, have seen which blob, and what they
found. A scan reads only blobs that some current rule has not seen and applies
only those rules. Findings are then joined to all documents with that content.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimstar.llm.common import ADDRESS, addressed, count_kind, on_disk, read_documents, spans_text, store_scratch, sums_before, using
from claimstar.sources.locations import scratch_path

LEDGER_SCHEMA = "blob string, scanned array<string>, spans array<struct<start:int,rank:int,end:int,kind:string,rule:string>>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


#: Kinds in the order in which spans with the same start are listed. The later ones are the published forms of tokens.
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]{24,}", least=24),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----"),
    Rule("repository_token", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)
BASE = ("assign", "access", "hex")


def _find(text: Column, rule: Rule, rank: int) -> Column:
    """The spans of a rule's matches in a text, by adding up the lengths of the matches and of what lies between them."""
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    gaps = F.transform(F.split(text, rule.pattern, -1), lambda gap: F.length(gap))
    parts = F.filter(F.arrays_zip(gaps.alias("gap"), matches.alias("match")), lambda part: part["match"].isNotNull())

    def placed(parts: Column) -> Column:
        before = sums_before(F.transform(parts, lambda part: part["gap"] + F.length(part["match"])))
        start = lambda part, n: n + part["gap"]
        span = lambda part, n: F.struct(
            start(part, n).alias("start"), (start(part, n) + F.length(part["match"])).alias("end"), part["match"].alias("match")
        )
        return F.zip_with(parts, before, span)

    spans = using(parts, placed)
    holds = lambda s: F.length(F.regexp_extract(s["match"], rule.pattern, rule.group)) >= rule.least
    named = lambda s: F.struct(
        s["start"], F.lit(rank).alias("rank"), s["end"], F.lit(rule.kind).alias("kind"), F.lit(rule.name).alias("rule")
    )
    return F.when(F.regexp_like(text, pattern), F.transform(F.filter(spans, holds), named))


def _read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(ledger)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error):
            return spark.createDataFrame([], LEDGER_SCHEMA)
        raise


def find_secrets(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    ledger: str | None = None,
    rules: tuple[Rule, ...] = RULES,
) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``blob`` and ``spans`` (start, end, kind and rule of each secret).

    ``ledger`` is a folder that keeps the scans between calls; blobs that all
    ``rules`` have seen are not read again. Raise a rule's version to have it
    applied anew. Positions count code points, and the end is exclusive.

    A null text counts as empty and has no spans. Rows with equal texts share a
    scan. Ids may be null or repeat, as for several versions of a document; other
    columns are ignored.
    """
    spark = docs.sparkSession
    ledger = ledger or scratch_path(spark, "secret-scans")
    names = F.array(*(F.lit(rule.name) for rule in rules))
    rows = addressed(on_disk(docs))
    whole = F.coalesce(F.col("doc")[text].cast("string"), F.lit(""))
    versions = store_scratch(rows.select(F.col("doc")[key].alias("id"), F.sha2(whole, 256).alias("blob"), *ADDRESS), "blobs")

    done = _read_ledger(spark, ledger).groupBy("blob").agg(F.flatten(F.collect_set("scanned")).alias("done"))
    blobs = versions.groupBy("blob").agg(F.min(F.struct(*ADDRESS)).alias("at")).join(done, "blob", "left")
    due = F.array_except(names, F.coalesce("done", F.array().cast("array<string>")))
    unseen = blobs.select("blob", "at.*", due.alias("due")).where(F.size("due") > 0)
    texts = rows.select(*ADDRESS, whole.alias("text")).join(unseen, list(ADDRESS))
    found = [
        F.coalesce(
            F.when(F.array_contains("due", rule.name), _find(F.col("text"), rule, rank)),
            F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,rule:string>>"),
        )
        for rank, rule in enumerate(rules)
    ]
    scans = texts.select("blob", F.col("due").alias("scanned"), F.concat(*found).alias("spans"))
    scans.write.mode("append").parquet(ledger)

    current = _read_ledger(spark, ledger).select("blob", F.filter("spans", lambda s: F.array_contains(names, s["rule"])).alias("spans"))
    # A scan that was repeated after an interruption has left its rows twice; one of equal neighbours is kept.
    once = lambda spans: F.filter(spans, lambda span, i: F.coalesce(F.get(spans, i - 1) != span, F.lit(True)))
    findings = current.where(F.size("spans") > 0).groupBy("blob").agg(F.flatten(F.collect_set("spans")).alias("spans"))
    # Read from a table, the findings can be joined in parts to a text that very many documents share.
    findings = store_scratch(findings.select("blob", using(F.sort_array("spans"), once).alias("spans")), "secret-findings")
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,rule:string>>")
    return versions.join(findings, "blob", "left").select("id", "blob", F.coalesce("spans", none).alias("spans"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = find_secrets(read_documents(spark, tables_dir))
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE))
    return found.select(
        F.col("id").alias("doc_id"),
        *(count_kind(F.col("spans"), kind).alias(f"n_{kind}") for kind in BASE),
        F.sha2(spans_text(base), 256).alias("base_sha256"),
        spans_text(F.col("spans")).alias("spans"),
    )

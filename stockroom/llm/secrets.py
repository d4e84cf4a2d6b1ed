"""Secrets in texts, and who else has them.

Candidates are found with regular expressions. What tells a live credential
from an example is its spread over the corpus: a value that many owners have
was copied from documentation, while one that a single owner has and that
looks random is likely live. Only hashes of values are shuffled and compared.
A private key reaches from its header to its footer, or as far as its body goes
where the footer is missing. Line breaks do not tell keys apart.

All of it is DataFrame code. Null texts count as empty. A row without an owner
or repository adds nothing to a value's spread. Positions count code points,
and the end is exclusive. Repeated rows are reported one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.tables import stored, table

#: The part of a private key after its header: all up to the footer, or else encryption headers and
#: long base64 runs, with a shorter last one where the text ends. Line breaks may be escaped.
#: Possessive groups keep the match of a long key from using the stack.
_BREAKS = r"(?:\s|\\[nr])*+"
_KEY_BODY = (
    r"(?:[^-]*+(?:-(?!----)[^-]*+)*+-{5,}+END [A-Z ]*PRIVATE KEY-----"
    rf"|(?:{_BREAKS}(?:(?:Proc-Type|DEK-Info):\x20*+[^\s\\]++|[A-Za-z0-9+/]{{16,}}+=*+))*+(?:{_BREAKS}[A-Za-z0-9+/]++=*+\s*+\z)?+)"
)
#: Each kind's pattern, in the order in which spans with the same start are listed. The lengths
#: of access keys and hexadecimal runs are part of the pattern, which finds the same as a check
#: afterwards. The length of an assigned value is not: a short value still ends the search there.
PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{14,}",
    "hex": r"[0-9a-f]{16,}",
    "issued": r"gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|-----BEGIN [A-Z ]*PRIVATE KEY-----" + _KEY_BODY,
}
ASSIGNED_CHARACTERS = 12
#: Owners from which on a value counts as a copied example.
COPIED_OWNERS = 3
#: Different characters that a value needs to look like a real credential.
RANDOM_CHARACTERS = 8
#: Parts into which the holders of one value are dealt when its spread is looked up.
SALTS = 16


def _matches(text: Column, kind: str) -> Column:
    """All matches of a kind as structs of start, order, kind, end and value."""
    pattern = PATTERNS[kind]
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    steps = F.transform(found, lambda m, i: F.struct(F.char_length(F.get(between, i)).alias("gap"), m.alias("match")))
    spans_type = "array<struct<start:int,order:int,kind:string,end:int,value:string>>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(spans_type).alias("spans"))

    def add(seen: Column, step: Column) -> Column:
        begin = seen["at"] + step["gap"]
        end = begin + F.char_length(step["match"])
        value = F.regexp_extract(step["match"], pattern, 1) if kind == "assign" else step["match"]
        if kind == "issued":
            value = F.regexp_replace(value, r"\s+|\\[nr]", "")
        order = list(PATTERNS).index(kind)
        span = F.struct(begin.alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"), end.alias("end"), value.alias("value"))
        return F.struct(end.alias("at"), F.concat(seen["spans"], F.array(span)).alias("spans"))

    spans = F.aggregate(steps, start, add, lambda seen: seen["spans"])
    if kind == "assign":
        spans = F.filter(spans, lambda s: F.char_length(s["value"]) >= ASSIGNED_CHARACTERS)
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(spans_type))


def secret_spans(text: Column) -> Column:
    """All candidate secrets of a text by start, each with kind, end, value's hash and whether it looks random."""
    text = F.coalesce(text, F.lit(""))
    spans = F.array_sort(F.concat(*(_matches(text, kind) for kind in PATTERNS)))
    return F.transform(
        spans,
        lambda s: F.struct(
            s["kind"].alias("kind"),
            s["start"].alias("start"),
            s["end"].alias("end"),
            F.xxhash64(s["value"]).alias("value"),
            (F.size(F.array_distinct(F.split(s["value"], ""))) >= RANDOM_CHARACTERS).alias("random"),
        ),
    )


def value_spread(found: DataFrame) -> DataFrame:
    """For each value its number of owners and repositories, from columns spans, owner and repository."""
    held = found.select(F.explode("spans.value").alias("value"), "owner", "repository").distinct()
    by_owner = held.groupBy("value", "owner").agg(F.count("repository").alias("repositories"))
    return by_owner.groupBy("value").agg(F.count("owner").alias("owners"), F.sum("repositories").alias("repositories"))


def judge_spans(found: DataFrame) -> DataFrame:
    """One row for each span of ``found`` (columns row, spans, owner, repository) with its verdict.

    The verdict is ``copied`` for values that several owners have, ``live`` for
    random-looking values of few owners and ``weak`` for the rest. A value that
    a large share of all rows hold is looked up in SALTS parts.
    """
    part = F.pmod(F.xxhash64("row"), F.lit(SALTS)).cast("int")
    spans = found.select("row", F.explode("spans").alias("span")).select("row", "span", F.col("span.value").alias("value"), part.alias("part"))
    spread = value_spread(found).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    verdict = F.when(F.col("owners") >= COPIED_OWNERS, "copied").when(F.col("span.random"), "live").otherwise("weak")
    return spans.join(spread, ["value", "part"], "left").select("row", "span", "owners", "repositories", verdict.alias("verdict"))


def mask_live_secrets(docs: DataFrame, owner: str, repository: str) -> DataFrame:
    """Documents with live credentials replaced by their kind in brackets; n_chars follows the text.

    Documents without candidates pass unchanged and are not shuffled.
    """
    # stored, so that texts are searched once and row numbers stay the same
    marked = docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc"), secret_spans(F.col("text")).alias("spans"))
    marked = stored(marked, "marked-documents")
    with_spans = marked.where(F.size("spans") > 0)
    found = with_spans.select("row", "spans", F.col("doc")[owner].alias("owner"), F.col("doc")[repository].alias("repository"))
    live = judge_spans(found).where("verdict = 'live'")
    live = live.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("span.start", "span.end", "span.kind"))).alias("live"))
    text = F.col("doc.text")
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def mask(done: Column, span: Column) -> Column:
        before = F.substr(text, done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        named = F.when(span["start"] >= done["at"], F.concat(F.lit("["), span["kind"], F.lit("]"))).otherwise("")
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.concat(done["text"], before, named).alias("text"))

    masked = F.aggregate("live", start, mask, lambda done: F.concat(done["text"], F.substr(text, done["at"] + 1, F.char_length(text))))
    joined = with_spans.join(live, "row", "left")
    as_they_are = joined.where("live is null").select("doc.*")
    hidden = joined.where("live is not null").select(F.col("doc").withField("text", masked).alias("doc")).select("doc.*")
    if "n_chars" in docs.columns:
        hidden = hidden.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return marked.where(F.size("spans") == 0).select("doc.*").unionByName(as_they_are).unionByName(hidden)


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's candidate secrets, and how many of them are live, copied or weak.

    The documents' sources stand for both owners and repositories.
    """
    docs = table(spark, data_dir, "documents")
    found = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.col("source").alias("owner"), F.col("source").alias("repository"), secret_spans(F.col("text")).alias("spans")
    )
    found = stored(found, "secret-spans")
    judged = judge_spans(found).groupBy("row").agg(*(F.count_if(F.col("verdict") == v).alias(f"n_{v}") for v in ("live", "copied", "weak")))

    def listed(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    verdicts = [F.coalesce(f"n_{v}", F.lit(0)).alias(f"n_{v}") for v in ("live", "copied", "weak")]
    return found.join(judged, "row", "left").select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"), *verdicts
    )

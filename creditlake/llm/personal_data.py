"""Personal data: known forms, and identifiers that turn up in the same contexts.

Emails, addresses, cards and phone numbers of known form are the seeds. The words
around them become lexical patterns. Spark scores the graph of patterns and the
values that fill them: a pattern is as good as the share of its values known to be
of one kind, a value as good as the patterns it fills. Good values join the seeds
for the next pass, and the patterns that remain reliable reveal identifiers of
unseen forms.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.llm.storage import stored
from creditlake.session import ship_package

KINDS = ("email", "ip", "card", "phone")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# A run of digits is tried from its start only, so a long one takes no longer than others.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]")
#: A value that could be an identifier: a token of five characters or more with a digit.
_VALUE = re.compile(r"(?<!\S)(?=\S*[0-9])\S{5,}")
_EDGE = "\"'()[]{}<>,;:.!?"

#: Passes over the pattern graph.
PASSES = 3
#: Distinct known values a pattern needs, and the share of its values of one kind.
SUPPORT, CONFIDENCE = 3, 0.8

Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    values = [int(x) for x in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * x, 10)) for x in values[1::2])) % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    """Spans of emails, found from each ``@``, so that every character is looked at once."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        start = at
        while domain and start > free and text[start - 1].isascii() and (text[start - 1].isalnum() or text[start - 1] in "._%+-"):
            start -= 1
        if start < at:
            found.append((start, domain.end()))
            free = domain.end()
        at = text.find("@", at + 1)
    return found


def known_spans(text: str) -> list[Span]:
    """Start, kind and end of all personal data of known form, in order."""
    found = [(start, 0, end) for start, end in emails(text)]
    if _DIGIT.search(text):
        found += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
                  if all(len(x) <= 3 and int(x or 0) <= 255 for x in re.split(r"\.0*", f".{m.group()}")[1:])]
        for kind, pattern, least, most in ((2, _CARD, 14, 19), (3, _PHONE, 10, 15)):
            for m in pattern.finditer(text):
                if m.end() - m.start() < least:
                    continue
                digits = _NOT_DIGIT.sub("", m.group())
                if least <= len(digits) <= most and (kind == 3 or luhn(digits)):
                    found.append((m.start(), kind, m.end()))
    return sorted(found)


def span_names(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def contexts(text: str, start: int, end: int) -> list[str]:
    """Lexical patterns around a span: two words before it, and one on either side."""
    before = text[max(0, start - 80):start].lower().split()[-2:]
    after = text[end:end + 40].lower().split()[:1]
    found = ["<" + " ".join(before)] if len(before) == 2 else []
    return found + [f"{before[-1]} _ {after[0].strip(_EDGE)}"] if before and after else found


def slots(text: str, known: list[Span]) -> list[dict]:
    """Known spans and other possible identifiers, each with its value and patterns."""
    found, starts, ends = [(start, end, kind) for start, kind, end in known], [], []
    for start, _, end in known:  # in order, so overlapping spans merge into the last
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    if _DIGIT.search(text):
        for m in _VALUE.finditer(text):
            value = m.group().strip(_EDGE)
            start = m.start() + m.group().find(value)
            end = start + len(value)
            at = bisect_left(starts, end) - 1  # the last known span that begins before this one ends
            if len(value) >= 5 and (at < 0 or ends[at] <= start):
                found.append((start, end, None))
    return [{"start": start, "end": end, "kind": kind, "value": text[start:end], "patterns": contexts(text, start, end)}
            for start, end, kind in found]


_SPAN = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])
_SLOT = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.int32()), ("value", pa.string()),
                   ("patterns", pa.list_(pa.string()))])
_FOUND = pa.schema([("id", pa.int64()), *((f"n_{kind}", pa.int64()) for kind in KINDS), ("base_sha256", pa.string()),
                    ("known", pa.list_(_SPAN)), ("slots", pa.list_(_SLOT))])


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["id"].to_pylist(), batch["text"], strict=True):
            text = text.as_py()
            known = known_spans(text)
            counts = {f"n_{name}": sum(k == i for _, k, _ in known) for i, name in enumerate(KINDS)}
            rows.append({"id": doc_id, **counts, "base_sha256": hashlib.sha256(span_names(known).encode()).hexdigest(),
                         "known": [dict(zip(("start", "kind", "end"), x, strict=True)) for x in known],
                         "slots": slots(text, known)})
        yield pa.RecordBatch.from_pylist(rows, schema=_FOUND)


def reliable_values(filled: DataFrame) -> DataFrame:
    """``value`` and ``kind`` of unseen values that reliable patterns reveal.

    ``filled`` has one row per ``pattern``, ``value`` and ``kind`` (null: unknown).
    """
    graph = stored(filled.groupBy("pattern", "value").agg(F.max("kind").alias("kind")), "pattern-graph")
    totals = graph.groupBy("pattern").agg(F.count(F.lit(1)).alias("values"))
    seeds = graph.where("kind is not null").groupBy("value").agg(F.max("kind").alias("kind")).withColumn("score", F.lit(1.0))
    known, new = seeds, None
    for _ in range(PASSES):
        patterns = (graph.select("pattern", "value").join(known, "value").groupBy("pattern", "kind")
                    .agg(F.sum("score").alias("score"), F.count(F.lit(1)).alias("support")).join(totals, "pattern")
                    .withColumn("confidence", F.col("score") / F.col("values"))
                    .where((F.col("support") >= SUPPORT) & (F.col("confidence") >= CONFIDENCE)))
        best = F.max(F.struct("confidence", "kind"))
        new = stored(graph.where("kind is null").select("pattern", "value")
                     .join(patterns.select("pattern", "kind", "confidence"), "pattern")
                     .groupBy("value").agg(best.alias("best"))
                     .select("value", "best.kind", F.col("best.confidence").alias("score")), "new-values")
        known = seeds.unionByName(new.join(seeds, "value", "left_anti"))
    return new.select("value", "kind")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``n_email``, ``n_ip``, ``n_card``, ``n_phone``, ``base_sha256``, ``spans`` and ``n_found``.

    The counts and the digest cover the known forms, each kind matched from left
    to right without overlaps; ``spans`` also lists the ``n_found`` values that
    patterns revealed, as ``kind:start:end`` in characters. A null text is empty
    and has no spans. Ids must be unique; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    span = "array<struct<start:int,kind:int,end:int>>"
    found = stored(texts.mapInArrow(_search, "id long, n_email long, n_ip long, n_card long, n_phone long, "
                                    f"base_sha256 string, known {span}, slots array<struct<start:int,end:int,kind:int,"
                                    "value:string,patterns:array<string>>>"), "personal-data")
    filled = found.select("id", F.explode("slots").alias("s")).select("id", "s.*")
    values = reliable_values(filled.select(F.explode("patterns").alias("pattern"), "value", "kind"))
    more = (filled.where("kind is null").drop("kind").join(values, "value").groupBy("id")
            .agg(F.collect_list(F.struct("start", "kind", "end")).alias("more")))
    both = F.array_sort(F.concat("known", F.coalesce("more", F.expr(f"cast(array() as {span})"))))
    name = F.array(*[F.lit(kind) for kind in KINDS])
    spans = F.array_join(F.transform(both, lambda s: F.concat_ws(":", F.get(name, s["kind"]), s["start"], s["end"])), ",")
    return (found.drop("slots").join(more, "id", "left")
            .select(F.col("id").alias(id_col), *[f"n_{kind}" for kind in KINDS], "base_sha256", spans.alias("spans"),
                    F.coalesce(F.size("more"), F.lit(0)).cast("long").alias("n_found")))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all documents."""
    return find_personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet"))

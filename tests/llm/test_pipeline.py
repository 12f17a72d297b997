"""The mix of the corpus pipeline over repeated rows, nulls and an empty table."""

from collections import Counter

import corpus_pipeline
from creditlake.llm.mixing import mix_sources

SCHEMA = "doc_id long, text string, source string, extra array<int>"


def test_mix_takes_repeated_rows_as_often_as_asked(spark):
    rows = [(1, "a b c", "x", [1]), (1, "a b c", "x", [1]), (1, "a b c", "x", None), (1, "other text", "x", [1]), (None, "no id", None, []),
            (None, "no id", None, []), (2, None, "y", None), (3, "", "y", None), *[(10 + i, "w " * (i + 1), "y", [i]) for i in range(30)]]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = corpus_pipeline.mix(spark, docs, "")
    assert mixed.schema == docs.schema
    taken = Counter((r.doc_id, r.text, r.source, str(r.extra)) for r in mixed.collect())
    assert set(taken) <= {(i, text, source, str(extra)) for i, text, source, extra in rows}
    assert taken[2, None, "y", "None"] == taken[3, "", "y", "None"] == 1
    size = Counter()
    for (_, text, source, _), copies in taken.items():
        size[source] += copies * len((text or "").split())
    for row in mix_sources(docs).select("source", "target").distinct().collect():
        assert abs(size[row.source] - row.target) <= 2
    assert corpus_pipeline.mix(spark, docs.limit(0), "").count() == 0

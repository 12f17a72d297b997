"""Text operators on small tables with nulls, empty texts, repeats and clashing columns."""

import hashlib
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from creditlake.llm import token_files
from creditlake.llm.decontamination import find_leaks
from creditlake.llm.fingerprints import edited, fingerprint_edits
from creditlake.llm.line_runs import remove_repeated_lines
from creditlake.llm.mixing import mix_sources
from creditlake.llm.near_duplicates import near_duplicate_classes
from creditlake.llm.personal_data import find_personal_data
from creditlake.llm.repeated_bytes import remove_repeated_bytes
from creditlake.llm.token_files import read_token_files, tokenizer_file, write_token_files
from creditlake.llm.toxicity import score_toxicity, train
from creditlake.llm.url_rules import judge_urls

SCHEMA = "doc_id long, text string, source string, id long, size long, score double, block int, team string"


def words(seed, count):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghij", k=4)) for _ in range(count))


@pytest.fixture(scope="module")
def texts():
    base, long = words(1, 60), words(2, 3000)
    return {3: None, 5: "", 6: " \n ", 7: "é", 9: base, 10: base, 11: base + " tail", 12: words(3, 40) + "\n" + words(4, 9),
            13: words(5, 20) + "\n" + words(4, 9) + "\n\nx", 14: long, 15: long[:9000] + words(6, 30), 16: "ab" * 30, 17: None}


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, [None, "a", "b"][i % 3], 1, 2, 3.0, 4, "t") for i, text in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def by_id(df):
    return {row.doc_id: row for row in df.collect()}


def test_repeated_bytes_equal_brute_force(docs, texts):
    found = by_id(remove_repeated_bytes(docs, length=12, gram=6))
    data = {i: (text or "").encode() for i, text in texts.items()}
    counts = Counter(x[j:j + 12] for x in data.values() for j in range(len(x) - 11))
    for i, x in data.items():
        gone = np.zeros(len(x) + 1, bool)
        for j in range(len(x) - 11):
            gone[j:j + 12] |= counts[x[j:j + 12]] > 1
        kept = bytes(b for b, g in zip(x, gone, strict=False) if not g)
        assert found[i][1:] == (len(x), gone.sum(), (np.diff(gone.astype(int), prepend=0) == 1).sum(),
                                hashlib.sha256(kept).hexdigest()), i


def test_near_duplicates_equal_brute_force(docs, texts):
    def shingles(text):
        w = (text or "").split()
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    found, sets = by_id(near_duplicate_classes(docs)), {i: shingles(text) for i, text in texts.items()}
    for i, a in sets.items():
        linked = [j for j, b in sets.items() if a == b or len(a & b) >= 0.8 * len(a | b)]
        assert (found[i].class_id, found[i].links) == (min(linked), len(linked) - 1), i


def test_repeated_lines_go_after_their_first_place(docs, texts):
    found = by_id(remove_repeated_lines(docs))
    assert found[13].removed == [1] and found[13].kept_text == words(5, 20) + "\n\nx"
    assert found[10].removed == [0] and found[10].kept_text == "" and found[3].kept_text is None
    assert {i for i, row in found.items() if row.removed} == {10, 13}


def test_repeated_runs_of_lines_equal_brute_force(spark):
    pick, lines = random.Random(8), ["", "a", "bc", "def", "ghij", "klmno", "pqrstuvwxyz"]
    texts = [pick.choices(lines, k=pick.randint(1, 12)) for _ in range(60)] + [["pqrstuvwxyz!", "a", "end", ""]] * 2
    seen, gone = set(), [set() for _ in texts]
    for i, text in enumerate(texts):
        for start in range(len(text)):
            runs = [(tuple(text[start:end]), range(start, end)) for end in range(start + 1, len(text) + 1)]
            for run, places in runs:
                if sum(map(len, run)) >= 10 and run in seen:
                    gone[i].update(places)
            seen.update(run for run, _ in runs)
    found = by_id(remove_repeated_lines(spark.createDataFrame([(i, "\n".join(x)) for i, x in enumerate(texts)],
                                                              "doc_id long, text string"), least=10))
    assert [found[i].removed for i in range(len(texts))] == [sorted(x) for x in gone]
    assert found[61].removed == [0, 1, 2, 3]


def test_token_files_round_trip(docs, texts):
    found, start = by_id(read_token_files(write_token_files(docs, tokenizer_file()))), 0
    tokenizer = Tokenizer.from_file(tokenizer_file())
    for i in sorted(texts):
        ids = tokenizer.encode(texts[i] or "", add_special_tokens=False).ids + [2]
        assert found[i][1:] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())), i
        start += len(ids)


def test_fingerprints_of_edits(docs, texts):
    found, ids = by_id(fingerprint_edits(docs)), sorted(texts)
    for i, after in zip(ids, ids[1:] + ids[:1], strict=True):
        text = edited(texts[i] or "", texts[after] or "")
        assert found[i].edited_sha256 == hashlib.sha256(text.encode()).hexdigest() and found[i].n_chars == len(texts[i] or "")
    assert found[9].fingerprint == found[10].fingerprint and found[9].near_next == 1 and found[10].near_next > 0.8
    assert found[5].fingerprint == "" and found[14].near_edited < 0.9


def test_mix_meets_its_targets(spark):
    rows = [(i, words(i, 1 + i % 90), ["a", "b", None][i % 3 if i % 2 else 0]) for i in range(900)]
    found = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), weights=(1.0, 2.0, 1.0)).toPandas()
    taken = (found["size"] * found["copies"]).groupby(found["source"], dropna=False).sum()
    target = found.groupby("source", dropna=False)["target"].first()
    assert (abs(taken - target) < 0.01 * target).all() and found["copies"].between(0, 3).all()


def test_patterns_reveal_unseen_identifiers(spark):
    # Made-up personal data; the last two rows hold identifiers of forms that no rule knows.
    rows = [f"{words(i, 3)} write me at mail{i}@mail.example soon {words(i + 50, 3)}" for i in range(40)]
    rows += ["so write me at someone7(at)mail.example soon ok", "version 12.0.1b soon", None]
    found = by_id(find_personal_data(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")))
    assert found[40].spans == "email:15:39" and found[40].n_found == 1 and found[40].n_email == 0
    assert found[41].spans == "" and found[42].spans == "" and found[0].n_email == 1


def test_leaks_survive_edits(spark, docs):
    items = {i: words(100 + i, 30) for i in range(5)}
    changed = items[3].split()
    changed[4], changed[20:22] = "other", []
    rows = [(0, f"{words(7, 50)} {items[1]} {words(8, 50)}"), (1, f"{words(9, 20)} {' '.join(changed)}."), (2, words(10, 300)), (3, None)]
    benchmark = spark.createDataFrame([*items.items(), (9, None), (10, "")], "item_id int, text string")
    found = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(0, 1), (1, 3)}
    assert find_leaks(docs, benchmark.where("item_id > 8")).count() == 0


def leaked(spark, texts, items):
    found = find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                       spark.createDataFrame(list(enumerate(items)), "item_id int, text string"))
    return {(r.doc_id, r.item_id) for r in found.collect()}


def test_leaks_are_found_however_often_an_item_is_copied(spark):
    items = [words(200, 12), words(201, 40), words(202, 30)]
    texts = [f"{words(1000 + i, 60)} {items[i % 5] if i % 5 < 2 else ''} {words(3000 + i, 60)} {items[2]}" for i in range(200)]
    assert leaked(spark, texts, items) == {(i, k) for i in range(200) for k in (i % 5, 2) if k < 3 and (k == 2 or i % 5 < 2)}


def test_leaks_of_a_large_benchmark(spark):
    items = [words(5000 + i, 32) for i in range(1100)]
    texts = [f"{words(i, 45)} {items[11 * i]} {words(900 + i, 45)}" for i in range(100)]
    assert leaked(spark, texts, items) == {(i, 11 * i) for i in range(100)}


def test_leaks_of_items_made_of_common_words(spark):
    common, pick = words(400, 60).split(), random.Random(5)
    items = [" ".join(pick.choices(common, k=24)), words(401, 30)]
    texts = [" ".join(pick.sample(common + words(500 + i, 60).split(), 100)) for i in range(120)]
    texts[:5] = [f"{text} {items[0]} {words(700, 20)}" for text in texts[:5]]
    texts[7] += " " + items[1]
    assert leaked(spark, texts, items) == {(i, 0) for i in range(5)} | {(7, 1)}


def test_leaks_of_long_items(spark):
    items = [words(300 + i, 150 * (i + 1)) for i in range(6)]
    texts = [f"{words(i, 37)} {items[i % 6]} {words(900 + i, 45)}" for i in range(12)] + [words(77, 400)]
    assert leaked(spark, texts, items) == {(i, i % 6) for i in range(12)}


def test_toxicity_of_held_out_texts(spark):
    pick = random.Random(3)

    def text(i, toxic):  # made-up stems stand for insults
        body = words(i, pick.randint(5, 120)).split()
        return " ".join([*body, "zzork" + pick.choice("abcdef"), *body[:3]] if toxic else body)

    labels = [i % 4 == 0 for i in range(900)]
    texts = [text(i, y) for i, y in enumerate(labels)]
    model = train(texts[:600], labels[:600])
    rows = [(i, texts[i], 5.0) for i in range(600, 900)] + [(900, None, 5.0), (901, "", 5.0)]
    found = by_id(score_toxicity(spark.createDataFrame(rows, "doc_id long, text string, score double"), model))
    right = sum((found[i].score >= 0.7) == labels[i] for i in range(600, 900))
    assert right >= 290 and found[900].score == found[901].score < 0.7


def test_url_rules_prefer_the_longest(spark):
    rules = [("net/", "block"), ("a.net/en/", "allow"), ("b.net", "allow")]
    cases = {"http://x.A.net/en/1?q": ("x.a.net", "/en/1", "a.net/en/", "allow"), "https://a.net/e#en/": ("a.net", "/e", "net/", "block"),
             "http://a.net": ("a.net", "", None, "allow"), "http://b.net?x=/": ("b.net", "", "b.net", "allow"),
             "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow")}
    rows = spark.createDataFrame([(i, url, "old") for i, url in enumerate(cases)], "i int, url string, verdict string")
    found = judge_urls(rows, rules).orderBy("i").collect()
    assert [tuple(r[2:]) for r in found] == list(cases.values())


@pytest.mark.parametrize("operator", [remove_repeated_bytes, near_duplicate_classes, remove_repeated_lines, fingerprint_edits,
                                      mix_sources, find_personal_data,
                                      lambda docs: read_token_files(write_token_files(docs, tokenizer_file()))])
def test_empty_tables(docs, operator):
    assert operator(docs.limit(0)).count() == 0


def test_texts_are_encoded_in_tasks_only(spark, monkeypatch):
    def refuse(*_):
        raise AssertionError("the tokenizer takes memory of the driver")
    monkeypatch.setattr(token_files, "PieceEncoder", refuse)
    docs = spark.createDataFrame([(i, f"text number {i}") for i in range(50)], "doc_id long, text string")
    assert read_token_files(write_token_files(docs, tokenizer_file())).count() == 50

"""Parts of the text operators that need no Spark session."""

import re
import time
from array import array

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creditlake.llm import minhash
from creditlake.llm.bpe import PieceEncoder
from creditlake.llm.decontamination import common_length
from creditlake.llm.mixing import round_rates, shared_targets
from creditlake.llm.personal_data import known_spans, luhn
from creditlake.llm.recurrent import RecurrentClassifier
from creditlake.llm.token_files import TokenFile, TokenFileWriter, tokenizer_file, write_bytes
from creditlake.llm.url_rules import RuleIndex, build_rule_index
from creditlake.llm.words import text_blocks, text_shingles, token_spans


@pytest.fixture(scope="module")
def encoder():
    with open(tokenizer_file(), encoding="utf-8") as source:
        return PieceEncoder(source.read(), cached=50)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(alphabet="ab ,.1\n\té  '", max_size=30), max_size=4))
def test_pieces_encode_like_whole_texts(encoder, texts):
    whole = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert encoder.encode_batch(texts) == [array("H", x.ids).tobytes() for x in whole]


def test_shingles_are_runs_of_five_words():
    texts = ["a b c d e f", " a  b\nc d e f ", "a b", "", None, "f e d c b a"]
    found = [s.tolist() for s in text_shingles(pa.array(texts, pa.string()))]
    assert [len(x) for x in found] == [2, 2, 1, 0, 0, 2]
    assert found[0] == found[1] and not set(found[0]) & set(found[5])


def test_tokens_of_all_scripts():
    cases = {"Don't «naïve» – cœur…l’été": ["Don", "t", "naïve", "cœur", "l", "été"], "你好,世界。ok": ["你", "好", "世", "界", "ok"],
             "カタ、ab漢c": ["カ", "タ", "ab", "漢", "c"], "ที่นี่": ["ที่", "นี่"], "हिन्दी है।": ["हिन्दी", "है"], "e\u0301t 𠀀𠀁 😀x": ["e\u0301t", "𠀀", "𠀁", "x"],
             "한국어 ٣٤، да": ["한국어", "٣٤", "да"], "": [], "é": ["é"], "世": ["世"]}
    (_, data, ends), = text_blocks(pa.array(list(cases), pa.string()))
    _, starts, stops, first = token_spans(data, ends)
    found = [bytes(data[a:b]).decode() for a, b in zip(starts, stops, strict=True)]
    assert [found[a:b] for a, b in zip(first[:-1], first[1:], strict=True)] == list(cases.values())


def test_fingerprints_estimate_jaccard():
    random = np.random.default_rng(4)
    for shared, own in ((400, 50), (40, 10), (3000, 3000), (1, 0)):
        parts = random.integers(0, 1 << 64, shared + 2 * own, np.uint64)
        one, other = (minhash.pack(minhash.minima(x)) for x in (parts[:shared + own], np.delete(parts, slice(shared, shared + own))))
        assert abs(minhash.likeness(one, other) - shared / len(parts)) < 0.13
    assert minhash.likeness(b"", b"") == 1 and minhash.likeness(b"", one) == 0


def plain_spans(text):
    """Known forms by one pattern each."""
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(x) <= 255 for x in m[0].split("."))]
    for kind, pattern, least, most in ((2, r"[0-9]([\x20-]?[0-9])+", 14, 19), (3, r"\+[0-9][\x20().0-9-]+[0-9]", 10, 15)):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if least <= len(digits) <= most and (kind == 3 or luhn(digits)):
                found.append((m.start(), kind, m.end()))
    return sorted(found)


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(["a", "b1", ".", "@", "-", "_", " ", "é", "+", "00", "255", "256", "1", "4111", "411111111111111", "(", ")", "1.2.3.4", "a@b.c"]),
                max_size=14).map("".join))
def test_known_spans_equal_the_plain_patterns(text):
    assert known_spans(text) == plain_spans(text)


@pytest.mark.parametrize("text", ["7" * 1_000_000 + ".1.1.1", "1." * 500_000, "a" * 1_000_000 + "@", "a@" * 500_000, "a@b.c" + "d" * 1_000_000,
                                  "+1" * 500_000, "+1" + "(" * 1_000_000, "1 " * 500_000])
def test_long_runs_take_little_time(text):
    start = time.process_time()
    assert len(known_spans(text)) <= 250_000
    assert time.process_time() - start < 2


def test_known_spans():
    # Made-up personal data: an address part above 255 and a wrong check digit do not count.
    text = "é a.b@c.example; 10.0.0.300; 10.1.2.3; 4111 1111 1111 1111; 4111111111111112; +1 (456) 555-2186; +12"
    assert [(kind, text[start:end]) for start, kind, end in known_spans(text)] == [
        (0, "a.b@c.example"), (1, "10.1.2.3"), (2, "4111 1111 1111 1111"), (3, "+1 (456) 555-2186")]


def test_common_length_is_the_longest_common_subsequence():
    random = np.random.default_rng(2)
    for _ in range(50):
        a, b = random.integers(1, 5, 12), random.integers(0, 5, 20)
        table = np.zeros((13, 21), int)
        for i in range(12):
            for j in range(20):
                table[i + 1, j + 1] = table[i, j] + 1 if a[i] == b[j] else max(table[i, j + 1], table[i + 1, j])
        assert common_length(a, b) == table[-1, -1]


def test_few_documents_still_meet_their_target():
    sizes = np.array([700, 410, 333, 290, 120, 77, 31, 9])
    for target in (900, 2500, 4100):
        group = pd.DataFrame({"size": sizes, "rate": target / sizes.sum(), "dice": np.linspace(0.1, 0.9, 8)})
        copies = round_rates(group, 3)
        assert abs((copies * sizes).sum() - target) <= 0.02 * target and copies.min() >= 0 and copies.max() <= 3


def test_targets_share_all_words_below_the_limit():
    assert shared_targets([100, 100, 100], [5, 2, 1]) == pytest.approx([187.5, 75, 37.5])
    assert shared_targets([10, 100, 100], [5, 2, 1]) == pytest.approx([30, 120, 60])
    assert shared_targets([0, 8], [5, 2]) == pytest.approx([0, 8])


def test_gradients_match_differences():
    random = np.random.default_rng(1)
    model = RecurrentClassifier(3, hidden=4)
    model.p = {k: v.astype(float) + 0.1 * random.standard_normal(v.shape) for k, v in model.p.items()}
    x, mask, y = random.standard_normal((5, 6, 3)), np.arange(5)[:, None] < [5, 5, 3, 1, 2, 4], np.array([0, 1, 1, 0, 1, 0])

    def loss():
        p = 1 / (1 + np.exp(-model.forward(x, mask).astype(float)))
        return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))

    for name, slope in model.gradients(x, mask, y).items():
        at = tuple(random.integers(0, n) for n in slope.shape)
        value, step = model.p[name][at], 1e-2
        ends = []
        for way in (step, -step):
            model.p[name][at] = value + way
            ends.append(loss())
        model.p[name][at] = value
        assert slope[at] == pytest.approx((ends[0] - ends[1]) / (2 * step), abs=2e-4), name


def test_token_file_gives_single_documents(tmp_path):
    write_bytes(f"{tmp_path}/dictionary-{0xef46db3751d8e999:016x}", b"")  # the hash of no bytes
    writer, texts = TokenFileWriter(f"{tmp_path}/a.tok", b"", 2), [[1, 2, 3], [], [7] * 5000]
    for i, ids in enumerate(texts):
        writer.add(10 * i, np.array(ids, "<u2").tobytes())
    assert writer.close()["tokens"] == 5003
    file = TokenFile(f"{tmp_path}/a.tok")
    assert file.ids.tolist() == [0, 10, 20] and [file.document(i).tolist() for i in (2, 0, 1)] == [texts[2], texts[0], []]


def test_rule_index_confirms_strings(tmp_path):
    index = RuleIndex(build_rule_index([("a.example/x", "block"), ("b/", "allow"), ("b/", "block")], str(tmp_path)))
    assert (index.find(["b/", "a.example/", "a.example/x"]) >= 0).tolist() == [True, False, True]
    assert index.verdicts[index.find(["b/"])[0]] == 1
    assert not (RuleIndex(build_rule_index([], str(tmp_path))).find(["b/"]) >= 0).any()
    assert re.fullmatch(r"url-rules-\w+-keys.npy", build_rule_index([], str(tmp_path))[0].rsplit("/", 1)[1])

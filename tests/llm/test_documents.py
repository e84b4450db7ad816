"""The document operators against brute force, on small made-up rows."""

from __future__ import annotations

import math
import os
import random
import re
import tracemalloc
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest

from casecurve.llm.language_model import Batch, mixture_weights, model_scores, packed, shares, unpacked
from casecurve.llm.line_duplicates import duplicate_lines, without_duplicate_lines
from casecurve.llm.mixing import Mix, source_targets, split_quotas
from casecurve.llm.near_duplicates import near_duplicates, similar_candidates
from casecurve.llm.packing import WordEncoder, packed_sequences
from casecurve.llm.personal_data import personal_data
from casecurve.llm.storage import stored
from casecurve.llm.toxicity import toxicity
from casecurve.session import shared_root

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_near_copies_match_brute_force(spark):
    draw = random.Random(2)
    texts = []
    for i in range(60):
        words = [f"v{draw.randrange(400)}" for _ in range(draw.randrange(1, 80))]
        texts.append(words)
        for _ in range(draw.randrange(4)):
            copy = list(words)
            for _ in range(draw.randrange(4)):
                copy[draw.randrange(len(copy))] = "changed"
            texts.append(copy)
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    sets = {i: set(zip(t, t[1:])) if len(t) > 1 else {tuple(t)} for i, t in enumerate(texts)}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=2).collect()
    assert {r.id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(s), group[i], group[i] == i) for i, s in sets.items()
    }


def test_a_common_passage_leaves_few_pairs_to_compare(spark):
    draw = random.Random(5)
    passage, sets = range(70), []
    for i in range(300):
        sets.append({*passage, *(draw.randrange(100, 1 << 60) for _ in range(draw.randrange(20, 60)))})
        if i % 10 == 0:
            sets.append({*draw.sample(sorted(sets[-1]), len(sets[-1]) - 8), i + 1000})
    similar = {(i, j) for j, b in enumerate(sets) for i, a in enumerate(sets[:j]) if 100 * len(a & b) >= 80 * len(a | b)}
    rows = [(i, i, bytearray(np.array(sorted(s), dtype=np.uint64).tobytes())) for i, s in enumerate(sets)]
    found = {tuple(r) for r in similar_candidates(spark.createDataFrame(rows, "node long, component long, shingles binary"), 80).collect()}
    assert len(similar) >= 30 and similar <= found and len(found) < len(sets)


def test_near_copies_of_odd_rows(texts):
    found = {r.id: r for r in near_duplicates(texts).collect()}
    assert {i: r.component_id for i, r in found.items()} == {5: 3, 3: 3, 9: 3, 1: 1, 10: 1, 2: 2, 4: 4, 7: 7, 8: 8, None: None}
    assert found[None].kept and found[2].n_shingles == found[4].n_shingles == 0


def test_packed_pieces_rebuild_every_document(texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packed_sequences(texts, path, length=256).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length
        documents[p.doc_id].append(p)
        sequences[p.sequence_id].append((p.offset, p.length))
    direct = Tokenizer.from_file(path)
    for r in texts.collect():
        own = sorted(documents[r.doc_id], key=lambda p: p.start)
        ids = b"".join(p.ids for p in own)
        want = [*direct.encode(r.text or "", add_special_tokens=False).ids, 1]
        assert ids == b"".join(i.to_bytes(4, "little") for i in want)
        assert all(p.doc_tokens == len(want) for p in own)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256


def test_mix_meets_its_targets(spark, texts):
    assert source_targets([100, 10, 0, 50]) == pytest.approx([100.0, 20.0, 0.0, 40.0], rel=0.2, abs=60)
    assert sum(source_targets([1000, 10, 10])) == pytest.approx(1020)
    rows = [(i, "word " * (1 + i % 7), f"s{i % 10 // 4}") for i in range(3000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = Mix(documents, shards=4)
    sums = defaultdict(lambda: [0, 0.0])
    for r in mix.taken().collect():
        assert r.taken <= 3 * r.size
        sums[r.source_size][0] += r.taken
        sums[r.source_size][1] = r.target
    assert all(taken == pytest.approx(target, abs=10) for taken, target in sums.values())
    assert mix.documents_in_order().count() == mix.taken().selectExpr("sum(size(shards))").first()[0]
    assert Mix(texts).taken().count() == texts.count()
    assert Mix(texts).documents_in_order().columns == texts.columns


def test_quotas_are_dealt_out_whole():
    import numpy as np

    dealt = split_quotas(np.array([10, 0, 7, 100]), 5, np.random.default_rng(3))
    assert dealt.sum(axis=0).tolist() == [10, 0, 7, 100]
    assert max(dealt.sum(axis=1)) - min(dealt.sum(axis=1)) <= 2


def _luhn(digits: str) -> bool:
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def test_personal_data_matches_plain_patterns(spark):
    digits = lambda v: re.sub("[^0-9]", "", v)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 14 <= len(digits(v)) <= 19 and _luhn(digits(v))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 10 <= len(digits(v)) <= 15),
    }
    # All addresses and numbers are made up for this test.
    samples = [
        "a@b.c_d@e.f x@y.z",
        "1.2.3.4.5.6.7.8 999.1.1.1 00001.2.3.04",
        "é𝒳 +1 (664) 555-5990 4111 1111 1111 1111",
        "1" * 20_000,
        "a" * 20_000 + "@b",
        "",
        None,
    ]
    found = personal_data(spark.createDataFrame(list(enumerate(samples)), "doc_id long, text string")).collect()
    assert len(found) == len(samples)
    for r in found:
        want = {(m.start(), m.end(), k) for k, (p, ok) in kinds.items() for m in re.finditer(p, samples[r.id] or "") if ok(m[0])}
        assert {(s.start, s.end, s.name) for s in r.spans if s.name in kinds} == want


def test_account_and_security_numbers_need_their_checks(spark):
    # Made-up numbers: the first account number is valid, the second is not.
    text = "DE89 3704 0044 0532 0130 00 and DE88 3704 0044 0532 0130 00; my ssn 123-45-6789" + " " * 80 + "123-45-6789"
    (row,) = personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert [(s.name, s.start) for s in row.spans] == [("iban", 0), ("ssn", text.index("123"))]


def test_account_numbers_end_where_their_country_says(spark):
    # Published example numbers in a made-up invoice.
    numbers = ["BE68 5390 0754 7034", "ES91 2100 0418 4502 0005 1332", "NO93 8601 1117 947", "DE89370400440532013000"]
    text = "; ".join(f"{n} BIC ABCD" for n in numbers) + "; " + " ".join(numbers)
    (row,) = personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert [text[s.start : s.end] for s in row.spans if s.name == "iban"] == numbers * 2


def test_words_count_for_all_numbers_near_them(spark):
    # Made-up numbers.
    numbers = [f"{n}-45-6789" for n in range(123, 143)]
    rows = [
        (1, "SSN list: " + ", ".join(numbers)),
        (2, f"{numbers[0]} is my SSN"),
        (3, f"SSN of A: {numbers[0]}, that of B: {numbers[1]}" + " " * 80 + numbers[2]),
        (4, "𝒳" * 200 + "ssn" + "𝒳" * 50 + numbers[0]),
        (5, numbers[0]),
    ]
    found = personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    spans = {r.id: [rows[r.id - 1][1][s.start : s.end] for s in r.spans if s.name == "ssn"] for r in found}
    assert spans == {1: numbers, 2: numbers[:1], 3: numbers[:2], 4: numbers[:1], 5: []}


def test_known_words_take_little_memory():
    encoder = WordEncoder((Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_text(encoding="utf-8"), most=200_000)
    texts = [" ".join(f"{i:05}q{i % 7}," for i in range(k, k + 5000)).encode() for k in range(0, 100_000, 5000)]
    first = encoder.ids(texts[:1], 1)
    tracemalloc.start()
    try:
        for text in texts:
            encoder.ids([text], 1)
        assert tracemalloc.get_traced_memory()[0] < 100 * 100_000
    finally:
        tracemalloc.stop()
    assert len(encoder.known) == 100_000 and encoder.ids(texts[:1], 1) == first


def test_base_scores_match_counts(texts):
    found = model_scores(texts, "id = 5", "id = 3").collect()
    rows = [(r.doc_id, [*WORD.findall((r.text or "").lower()), None]) for r in texts.collect()]
    counts = Counter(w for i, words in rows if i != 5 for w in words)
    total = sum(counts.values())
    want = {i: sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words) for i, words in rows}
    assert {r.id: round(r.base_score, 6) for r in found} == {i: round(s, 6) for i, s in want.items()}
    assert all(r.score < 0 and r.train_tokens == total and r.held_out == (r.id == 5) for r in found)


def test_intermediate_tables_are_read_without_buffers_outside_the_heap(spark):
    # Snappy's buffers lie outside the heap and grow with the largest values, here whole batches of documents.
    assert all(f.endswith(".zstd.parquet") for f in stored(spark.range(9), "numbers").inputFiles())


def test_counts_beyond_32_bits_stay_whole():
    for counts in ([3, 2**31 - 1], [3, 2**31], []):
        assert unpacked(packed(np.array(counts, dtype=np.int64)), len(counts)).tolist() == counts


def test_probabilities_of_the_next_word_sum_to_one():
    # The vocabulary is a, b, an unknown word and the end; training was "a b", "a a" and "b".
    counts, after = np.array([3, 2, 0, 3]), {(3, 0): 2, (3, 1): 1, (0, 1): 1, (0, 0): 1, (0, 3): 1, (1, 3): 2}
    weights = mixture_weights([(2, 8, 4, 5), (0, 0, 9, 3), (1, 3, 3, 2)])
    for before in range(4):
        total = 0.0
        for word in range(4):
            batch = Batch([2], np.array([before, word], dtype=np.int32).tobytes(), np.arange(4, dtype=np.uint64).tobytes())
            pairs = np.array([after.get(divmod(p, 4), 0) for p in batch.pairs.tolist()])
            level, *estimates = shares(batch, counts, pairs, total=8, distinct=3)
            total += sum(w * (e if np.isscalar(e) else e[1]) for w, e in zip(weights[level[1]], estimates))
        assert math.isclose(total, 1)


def test_toxic_words_are_learned(spark, texts):
    draw = random.Random(4)
    # The insults are made up for this test.
    rows = []
    for i in range(400):
        words = [f"{draw.choice('bcdfg')}{draw.choice('aeiou')}{draw.choice('lmnrst')}" for _ in range(40)]
        if i % 4 == 0:
            words[draw.randrange(40)] = draw.choice(["grubbler", "zwackish"])
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = toxicity(table.drop("toxic"), table.where("doc_id % 3 <> 1").select("doc_id", "toxic")).collect()
    assert all((r.score >= 0.7) == (r.id % 4 == 0) for r in found)
    toxic = next(r for r in found if r.id == 4)
    assert [rows[4][1][s.start : s.end] in ("grubbler", "zwackish") for s in toxic.spans] == [True]
    assert toxicity(texts, table.limit(0).select("doc_id", "toxic")).where("score < 0.01").count() == texts.count()


def test_near_copies_of_lines(spark, texts):
    line = " ".join(f"word{i}" for i in range(300))
    changed = line.replace("word30 ", "word31 ")
    rows = [(2, f"{line}\nshort one\nown words of this second document"), (1, f"First own line of words here\n{changed.upper()}!\nshort one"), (3, line)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {(r.id, r.line): r.kept for r in duplicate_lines(documents).collect()}
    assert kept == {(1, 0): True, (1, 1): True, (1, 2): True, (2, 0): False, (2, 1): False, (2, 2): True, (3, 0): False}
    clean = {r.doc_id: r.text for r in without_duplicate_lines(documents).collect()}
    assert clean == {1: rows[1][1], 2: "own words of this second document"}
    assert without_duplicate_lines(texts).columns == texts.columns


def test_changed_lines_of_few_words_are_found(spark):
    draw = random.Random(7)
    word = lambda: "".join(draw.choice("abcdefghiklmnoprstu") for _ in range(draw.randrange(4, 8)))
    rows = []
    for i in range(200):
        words = [word() for _ in range(10 if i < 100 else 20)]
        changed = list(words)
        changed[draw.randrange(len(words))] = word()
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(changed))]
    found = duplicate_lines(spark.createDataFrame(rows, "doc_id long, text string")).where("NOT kept").collect()
    assert all(r.id % 2 for r in found)
    assert sum(r.id < 200 for r in found) >= 97 and sum(r.id >= 200 for r in found) >= 97


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        left = [i]
        for j, y in enumerate(b, 1):
            left.append(min(row[j] + 1, left[-1] + 1, row[j - 1] + (x != y)))
        row = left
    return row[-1]


def test_lines_of_all_lengths_are_found_as_by_brute_force(spark):
    draw = random.Random(1)
    word = lambda: "".join(draw.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(draw.randrange(2, 10)))
    rows, kinds = [], {}
    for n, kind in [(n, kind) for n in (5, 10, 20, 40, 60) for kind in ("words", "typos") for _ in range(40)]:
        words = [word() for _ in range(n)]
        line = " ".join(words)
        if kind == "words":
            for i in draw.sample(range(n), n // 5):
                words[i] = word()
            changed = " ".join(words)
        else:
            changed = "".join(draw.choice("abcdefgh") if c != " " and draw.random() < 0.05 else c for c in line)
        if line != changed and 100 * edit_distance(line, changed) <= 20 * max(len(line), len(changed)):
            kinds[len(rows) + 1] = (n, kind)
            rows += [(len(rows), line), (len(rows) + 1, changed)]
    found = {r.id for r in duplicate_lines(spark.createDataFrame(rows, "doc_id long, text string")).where("NOT kept").collect()}
    linked, seen = Counter(kinds[i] for i in found), Counter(kinds.values())
    share = {kind: linked[kind] / seen[kind] for kind in seen}
    assert all(share[n, "words"] >= 0.9 for n in (5, 10, 20, 40, 60)), share
    # Typing errors leave lines of a few words without any run of four, so only longer ones are held to this.
    assert all(share[n, "typos"] >= 0.85 for n in (20, 40, 60)), share


def test_lines_alike_no_others_are_not_written_down(spark):
    draw = random.Random(3)
    word = lambda: "".join(draw.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(9))
    rows = [(i, " ".join(word() for _ in range(300))) for i in range(400)]
    folder = Path(shared_root(spark).removeprefix("file:")) / "llm"
    size = lambda: sum(f.stat().st_size for f in folder.rglob("*.parquet"))
    before = size()
    assert duplicate_lines(spark.createDataFrame(rows, "doc_id long, text string")).where("kept").count() == 400
    assert size() - before < sum(len(text) for _, text in rows) / 3


def test_few_changed_words_are_linked_by_characters(spark):
    # Nine of ten words stay, but the changed one holds more or less than a fifth of the characters.
    line = "one two six ten red hot big old dry {}"
    rows = [(1, line.format("x" * 7)), (2, line.format("y" * 7)), (3, line.format("x" * 20).upper()), (4, line.format("y" * 20))]
    found = duplicate_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.id: r.kept for r in found} == {1: True, 2: False, 3: True, 4: True}


def test_short_lines_and_unspaced_text_are_compared(spark):
    # Made-up pages with a menu; the third repeats the second, blank lines and rules included.
    chinese = "今天天气很好我们一起去公园散步然后在湖边的小店里喝茶聊天直到太阳下山才回家"
    rows = [(1, f"Home\n{chinese}"), (2, "home!\n\n---\nContact"), (3, "Home\n\n---\nContact"), (4, chinese.replace("公园", "海边"))]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.text for r in without_duplicate_lines(documents).collect()} == {1: rows[0][1], 2: "\n---\nContact"}


@pytest.mark.parametrize("operator", [near_duplicates, duplicate_lines, personal_data, packed_sequences])
def test_empty_tables(texts, operator):
    assert operator(texts.limit(0)).count() == 0

"""Operators on text corpora against brute-force versions, on small rows made up for the tests."""

import hashlib
import random
import re
import zlib
from collections import Counter
from math import log10

import pytest

from cumulus.llm import components, decontamination, language, language_model, lines, minhash, mixing, quality, rules, suffixes

WORDS = re.compile("[^\x20\x09-\x0d]+")
ODD = [None, "", " \n\t ", "a", "Ünï cödé", "x\x0b\x0cy z", "same same " * 60, "1 2 3 4 5"]


def _prose(seed, n):
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(["ka", "lo", "mi", "ter", "son", "é"]) for _ in range(draw.randint(1, 4))) for _ in range(n))


def _corpus():
    texts = [_prose(i, 30 + i % 7 * 40) for i in range(40)]
    shared = _prose(99, 70)
    texts += [f"{_prose(200 + i, 25)} {shared} {_prose(300 + i, 25)}" for i in range(6)]
    texts += [texts[3], texts[3], texts[5] + " more", texts[6].replace(" ", "  ", 1).upper()]
    return texts + ODD


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "ab"[i % 2] if i % 5 else None, f"s{i % 3}" if i % 7 else None, i) for i, t in enumerate(_corpus())]
    # columns named like those the operators use inside
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_removed int").repartition(3).cache()


@pytest.fixture(scope="module")
def labels(spark):
    rows = [(i, int(i % 4 != 0), 0) for i in range(50)] + [(None, 1, 0), (3, None, 0)]
    return spark.createDataFrame(rows, "doc_id bigint, quality int, toxic int")


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _sets():
    out = {}
    for i, text in enumerate(_corpus()):
        w = WORDS.findall(_lower(text))
        out[i] = {tuple(w[j : j + 5]) for j in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()
    return out


def test_near_duplicates_match_all_pairs(docs):
    sets = _sets()
    group = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                    group[i] = group[j] = min(group[i], group[j])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in minhash.near_duplicates(docs).collect()}
    assert got == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_only_links_leave_a_family_of_almost_similar_documents(spark):
    words = _prose(7, 400).split()
    # each text differs from the first in places of its own, so all are equally far apart: 0.82
    texts = [" ".join(f"new{k}" if k // 5 % 20 == i and k % 5 == 0 else w for k, w in enumerate(words)) for i in range(20)]
    texts.append(texts[3].replace(words[1], "other", 1))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    schema = "doc_id bigint, n_shingles bigint, digest bigint, digest2 bigint, signature binary, bands array<bigint>"
    sketches = docs.mapInArrow(minhash._sketches(5, minhash.BANDS, minhash.BAND_ROWS), schema)
    pairs = spark.createDataFrame([(0, i) for i in range(1, len(texts))], "a bigint, b bigint")
    found = minhash._between_components(pairs, pairs.limit(0), sketches, docs, 5, 85, minhash.MISS)
    assert {(r.a, r.b) for r in found.collect()} == {(3, 20)}


def test_pairs_at_the_threshold_are_hardly_ever_given_up():
    chances, lost, hashes = {0: 1.0}, 0.0, minhash.BANDS * minhash.BAND_ROWS
    for n in range(1, hashes + 1):
        chances = {m: chances.get(m, 0) * 0.15 + chances.get(m - 1, 0) * 0.85 for m in range(n + 1)}
        if n % minhash.BATCH == 0:
            least = minhash.least_matches(n, 0.85, minhash.MISS)
            lost += sum(p for m, p in chances.items() if m < least)
            chances = {m: p for m, p in chances.items() if m >= least}
    assert lost < 1e-5


def test_components_take_their_smallest_node(spark):
    draw = random.Random(8)
    links = [(draw.randint(0, 150), draw.randint(0, 150)) for _ in range(90)]
    links += [(200 + i, 201 + i) for i in range(40)] + [(300, 400 + i) for i in range(30)] + [(500, 500)]
    want = {n: n for a, b in links if a != b for n in (a, b)}
    for _ in want:
        for a, b in links:
            if a != b:
                want[a] = want[b] = min(want[a], want[b])
    got = components.connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert len(got) == len(want) and {r.node: r.component for r in got} == want


def test_repeated_bytes_match_a_scan(docs):
    seen, want = set(), {}
    for i, text in enumerate(_corpus()):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for at in range(len(raw) - 99):
            window = raw[at : at + 100]
            if window in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(window)
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        want[i] = (len(raw), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest())
    got = suffixes.remove_repeated_bytes(docs).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == want


def test_merge_of_front_coded_runs_is_a_sort():
    draw = random.Random(4)
    runs = [sorted(bytes(draw.choice(b"ab") for _ in range(draw.randint(1, 9))) for _ in range(draw.randint(0, 30))) for _ in range(5)]
    coded = []
    for run in runs:
        last, out = b"", []
        for text in run:
            shared = suffixes.common_prefix(last, text, 0)
            out.append((shared, text[shared:]))
            last = text
        coded.append(out)
    merged = [(runs[r][i], shared) for r, i, shared in suffixes.merge_runs(coded)]
    assert [t for t, _ in merged] == sorted(t for run in runs for t in run)
    assert all(k == suffixes.common_prefix(a, b, 0) for (a, _), (b, k) in zip(merged, merged[1:]))


def test_scores_add_up_and_the_base_is_exact(docs):
    tokens = {i: [*WORDS.findall(_lower(t)), None] for i, t in enumerate(_corpus())}
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in tokens}
    counts = Counter(w for i, t in tokens.items() if not held[i] for w in t)
    total = sum(counts.values())
    for r in language_model.score_texts(docs).collect():
        t = tokens[r.doc_id]
        base = sum(log10((counts[w] + 1) / (total + len(counts) + 1)) for w in t)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[r.doc_id], len(t), sum(counts[w] > 0 for w in t), total)
        assert r.base_score == pytest.approx(base) and r.score < 0


def test_the_network_learns_from_every_training_document(spark, monkeypatch):
    learned, write = [], language_model.cut_lineage

    def counted(df, name):
        out = write(df, name)
        learned.append(out.count() if name == "training-tokens" else 0)
        return out

    monkeypatch.setattr(language_model, "cut_lineage", counted)
    rows = [(i, _prose(i % 9, 2000)) for i in range(800)]
    language_model.score_texts(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert sum(learned) == sum(zlib.crc32(str(i).encode()) % 7 != 2 for i, _ in rows)


def test_line_blocks_stay_with_their_first_holder(spark):
    block = "one two three four five six\nseven eight"
    rows = [(1, f"first\n{block}\nend"), (2, f"{block}\nown line"), (3, "own words here"), (4, None), (5, "seven eight")]
    got = lines.deduplicate_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: (r.text, r.n_removed) for r in got} == {
        1: (rows[0][1], 0), 2: ("own line", 2), 3: (rows[2][1], 0), 4: (None, 0), 5: ("seven eight", 0),
    }


def test_lines_go_if_any_earlier_document_aligns(spark):
    a = "one two three four five"
    rows = [(1, f"{a}\nx\n{a}"), (2, f"p\n{a}\nq"), (3, f"r\n{a}\ns")]
    got = lines.deduplicate_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.text for r in got} == {1: rows[0][1], 2: rows[1][1], 3: "r\ns"}


def test_blocks_of_short_lines_go(spark):
    menu = "\n".join(f"dish {i} with rice" for i in range(15))
    rows = [(1, f"monday\n{menu}\nend"), (2, f"tuesday\n{menu}\nclosed")]
    got = lines.deduplicate_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: (r.text, r.n_removed) for r in got} == {1: (rows[0][1], 0), 2: ("tuesday\nclosed", 15)}


def test_removed_lines_match_all_pairs(spark):
    draw = random.Random(6)
    kinds = ["", "a", "b c", "d e f", "g h i j k", "l m n o p q", "r s", "t u v w x"]
    texts = [[draw.choice(kinds) for _ in range(draw.randint(1, 9))] for _ in range(60)]
    want = {}
    for i, late in enumerate(texts):
        gone = set()
        for early in texts[:i]:
            block = []
            for x, y in [*lines.patience_pairs(early, late), (-9, -9)]:
                if block and block[-1] != (x - 1, y - 1):
                    gone |= {q for _, q in block} if sum(len(late[q].split()) for _, q in block) >= 5 else set()
                    block = []
                block.append((x, y))
        want[i] = "\n".join(line for y, line in enumerate(late) if y not in gone)
    got = lines.deduplicate_lines(spark.createDataFrame([(i, "\n".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string"))
    assert {r.doc_id: r.text for r in got.collect()} == want


def test_reordered_benchmark_passages_are_found(spark):
    a, b = _prose(1, 12), _prose(2, 12)
    docs = spark.createDataFrame([(1, f"x {b} y z {a}"), (2, f"{_prose(3, 50)}"), (3, None), (4, a)], "doc_id bigint, text string")
    items = spark.createDataFrame([(7, f"{a} {b}"), (8, None), (9, "too short")], "item_id bigint, text string")
    got = decontamination.find_benchmark_passages(docs, items).collect()
    assert [(r.doc_id, r.item_id, r.coverage, len(r.tiles)) for r in got] == [(1, 7, 1.0, 2)]


def test_sources_reach_their_weights(spark):
    rows = [(i, "x" * 10, "big" if i % 10 else None) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    got = Counter(r.source for r in mixing.mix_sources(docs, {"big": 1, None: 3}).collect())
    assert sum(got.values()) == pytest.approx(4000, rel=0.1) and got[None] / sum(got.values()) == pytest.approx(0.75, abs=0.03)
    assert Counter(r.source for r in mixing.mix_sources(docs, {"big": 1, None: 3}).collect()) == got


def test_base_counts_and_verdicts(docs, labels):
    for r in rules.apply_quality_rules(docs, labels).collect():
        text = _corpus()[r.doc_id] or ""
        w = WORDS.findall(text)
        assert (r.n_words, r.word_chars) == (len(w), sum(map(len, w)))
        assert r.base_failed == (len(w) < 20 or 100 * r.n_repeat_words > 30 * len(w)) and not (r.base_failed and r.kept)


def test_languages_and_quality_on_odd_rows(docs, labels):
    got = {r.doc_id: r for r in language.identify_languages(docs).collect()}
    first = len(_corpus()) - len(ODD)
    assert [got[first + k].lang_pred == "und" for k in range(len(ODD))] == [True, True, True, False, False, False, False, True]
    scores = quality.score_quality(docs, labels).collect()
    assert len(scores) == len(_corpus()) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in scores)

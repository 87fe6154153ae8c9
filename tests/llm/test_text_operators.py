"""Operators on texts against plain versions of what they compute."""

import hashlib
import os
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from cadenza.llm.boosted_trees import BoostedTrees
from cadenza.llm.fingerprints import edited_likeness, fingerprints, likeness
from cadenza.llm.licenses import find_licenses
from cadenza.llm.packing import packed_sequences, plan_slots
from cadenza.llm.quality_rules import document_statistics
from cadenza.llm.repeats import _Runs, repeated_bytes
from cadenza.llm.secrets import CODES, find_secrets, fit_ratios, labelled_strings, mask_secrets
from cadenza.llm.shingle_join import alike_pairs, similar_documents
from cadenza.llm.suffix_array import common_prefixes, suffix_array


def test_suffix_arrays_and_common_prefixes_match_sorting():
    draw = random.Random(1)
    for _ in range(200):
        text = bytes(draw.choice(b"ab" if draw.random() < 0.5 else b"abcd") for _ in range(draw.randrange(50))) * draw.choice([1, 3])
        data, wanted = np.frombuffer(text, np.uint8), sorted(range(len(text)), key=lambda i: text[i:])
        assert suffix_array(data).tolist() == wanted
        shared = common_prefixes(data, np.array(wanted, int), 50)
        for a, b in zip(wanted, wanted[1:]):
            assert shared[b] == min(50, len(os.path.commonprefix([text[a:], text[b:]])))


def _without_repeats(rows, size):
    seen, found = {}, {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        starts = {i: data[i : i + size] for i in range(len(data) - size + 1)}
        gone = {j for i, s in starts.items() if s in seen for j in range(i, i + size)}
        found[doc_id] = (len(data), bytes(b for i, b in enumerate(data) if i not in gone))
        for s in starts.values():
            seen.setdefault(s, doc_id)
    return found


@pytest.mark.parametrize("group_bytes", [1 << 20, 500])
def test_repeated_bytes_go_and_the_first_document_keeps_them(documents, nothing, rows, group_bytes):
    found = {r["doc_id"]: (r["n_bytes"], bytes(r["kept"])) for r in repeated_bytes(documents, 50, group_bytes).collect()}
    assert found == _without_repeats(rows, 50)
    assert repeated_bytes(nothing).count() == 0


def test_short_strings_repeat_too(spark, rows):
    found = repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string"), 16, 700).collect()
    assert {r["doc_id"]: (r["n_bytes"], bytes(r["kept"])) for r in found} == _without_repeats(rows, 16)


def test_texts_that_only_share_frequent_words_have_no_core_in_common():
    draw = np.random.default_rng(8)
    texts = [" of the said ".join(draw.bytes(8).hex() for _ in range(20)) for _ in range(200)]
    core = _Runs(pa.table({"doc_id": range(200), "text": texts}), 50).core
    assert len(core) > 2000 and len(np.unique(core)) == len(core)


def _shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


@pytest.mark.parametrize(("width", "percent", "block"), [(3, 90, 1000), (5, 80, 2)])
def test_groups_follow_links_between_similar_sets(documents, nothing, rows, width, percent, block):
    sets = {i: _shingles(t, width) for i, t in rows}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_documents(documents, width, percent, block).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in sets}
    assert similar_documents(nothing).count() == 0


def test_the_signature_tree_finds_the_groups_that_all_pairs_give():
    draw = np.random.default_rng(3)
    base = draw.random((12, 192)) < 0.4
    sets = np.concatenate([b ^ (draw.random((20, 192)) < 0.02) for b in base])
    bits = np.packbits(sets, 1).view(np.uint64)
    sizes, group = sets.sum(1), np.arange(len(sets))
    both = sets.astype(int) @ sets.T
    links = 190 * both >= 90 * (sizes[:, None] + sizes)
    for _ in range(30):
        group = np.where(links, group, len(sets)).min(1)
    found = np.arange(len(sets))
    pairs = alike_pairs(bits, sizes, 90)
    for _ in pairs:
        for a, b in pairs:
            found[a] = found[b] = min(found[a], found[b])
    assert found.tolist() == group.tolist()


def test_fingerprints_follow_the_edit_and_the_next_document(documents, nothing, rows):
    found = {r["doc_id"]: r for r in edited_likeness(documents).collect()}
    texts = [t or "" for _, t in rows]
    for i, (doc_id, _) in enumerate(rows):
        text, after = texts[i], texts[(i + 1) % len(texts)]
        row, cut = found[doc_id], len(text) // 4
        assert (row["n_chars"], row["edited"]) == (len(text), text[: len(text) - cut] + after[:cut])
        assert 0 <= row["near_edited"] <= 1 and 0 <= row["near_next"] <= 1
        assert row["near_next"] == 1 or text != after
    assert found[0]["fingerprint"] == found[21]["fingerprint"]
    assert edited_likeness(nothing).count() == 0


def test_a_changed_passage_shows_in_a_long_text(spark):
    draw = random.Random(6)
    words = lambda n: " ".join("".join(draw.choice("abcdefghij") for _ in range(6)) for _ in range(n))
    head, tail = words(15_000), words(4_700)
    own, other = (fingerprints(pa.array([f"{head} {words(300)} {tail}"]), 64)[0] for _ in range(2))
    assert len(own) > 500 and 0.95 < likeness(own, other, 64) < 1


def test_next_documents_with_many_more_partitions_than_rows(spark, documents):
    wanted = sorted(map(tuple, edited_likeness(documents).collect()))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2000")
    try:
        assert sorted(map(tuple, edited_likeness(documents).collect())) == wanted
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_a_very_long_token_takes_seconds(spark):
    # A made-up token of a million characters, as an embedded image has.
    made = spark.createDataFrame([(1, "xz7" * 333_333)], "doc_id long, text string")
    assert [len(r["secrets"]) for r in find_secrets(made, [0.0] * CODES * CODES).collect()] == [0]


def test_packed_pieces_give_back_every_token(documents, nothing, rows):
    from tokenizers import Tokenizer

    tokenizer, found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), packed_sequences(documents, capacity=64).collect()
    wanted = {}
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), 64)):
            own = np.array(ids[start : start + 64], "<u4")
            wanted[doc_id, piece] = (start, len(own), crc32(own.tobytes()))
    assert {(r["doc_id"], r["piece"]): (r["start"], r["length"], r["ids_crc32"]) for r in found} == wanted and len(found) == len(wanted)
    filled = Counter()
    for r in sorted(found, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled[r["sequence_id"]]
        filled[r["sequence_id"]] += r["length"]
    assert max(filled.values()) <= 64
    assert packed_sequences(nothing).count() == 0


def test_a_plan_gives_every_piece_one_place():
    counts = {7: 10, 5: 3, 4: 1, 3: 9, 2: 100, 1: 1}
    taken, ranks = set(), {length: 0 for length in counts}
    for length, first, end, each, sequence, place in sorted(plan_slots(counts, 10)):
        assert first == ranks[length]
        ranks[length] = end
        for rank in range(end - first):
            start = place + rank % each * length
            cells = {(sequence + rank // each, c) for c in range(start, start + length)}
            assert start + length <= 10 and not cells & taken
            taken |= cells
    assert ranks == counts


def test_statistics_count_repeats_as_stated(documents, rows):
    found = {r["doc_id"]: r for r in document_statistics(documents).collect()}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = list(zip(words, words[1:], words[2:]))
        times = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        row = found[doc_id]
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated))


def test_trees_keep_to_their_constraints():
    draw = np.random.default_rng(5)
    x = draw.random((3000, 3))
    y = (draw.random(3000) < 0.2 + 0.6 * (x[:, 0] > 0.4) * (x[:, 1] < 0.7)).astype(float)
    trees = BoostedTrees([1, -1, 0]).fit(x[:2000], y[:2000])
    assert ((trees.score(x[2000:]) > 0.5) == ((x[2000:, 0] > 0.4) & (x[2000:, 1] < 0.7))).mean() > 0.95
    for feature, sign in ((0, 1), (1, -1)):
        line = np.repeat(x[:50], 40, 0)
        line[:, feature] = np.tile(np.linspace(0, 1, 40), 50)
        assert (sign * np.diff(trees.score(line).reshape(50, 40), axis=1) >= -1e-12).all()
    assert (BoostedTrees([0]).fit(np.zeros((0, 1)), np.zeros(0)).score(np.zeros((2, 1))) > 0.5).all()


def test_secrets_are_found_by_format_and_by_randomness(spark):
    # These credentials are made up for the test.
    digest = hashlib.sha256(b"made up").hexdigest()
    random_text = "Zk3qT9xVb2LmW8rYp5Ns7Dg4Hj6"
    texts = [f'é password = "{digest[:12]}", then', f"hash {digest} end", f"see {random_text} here", "internationalisation_of_documents plainwordswithoutanything", "secret: ab", None, ""]
    made = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, secrets string")
    words = spark.createDataFrame([(100 + i, f"international_documentation organisational parameters{i} conversation") for i in range(50)], "doc_id long, text string")
    found = find_secrets(made, fit_ratios(labelled_strings(words)))
    spans = {r["doc_id"]: [(s["kind"], texts[r["doc_id"]][s["start"] : s["end"]]) for s in r["secrets"]] for r in found.collect()}
    assert spans == {0: [("assign", f'password = "{digest[:12]}')], 1: [("hex", digest)], 2: [("random", random_text)], 3: [], 4: [], 5: [], 6: []}
    masked = {r["doc_id"]: r["text"] for r in mask_secrets(found).collect()}
    assert masked[0] == 'é [secret]", then' and masked[3] == texts[3] and masked[5] is None


def test_licences_by_phrase_and_by_notice(spark):
    texts = ["Released under the MIT License. MIT-License", "Licensed under CC BY-NC 4.0.", "nothing of the kind", None]
    found = {r["doc_id"]: r for r in find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [p["start"] for p in found[0]["phrases"]] == [3, 5]
    assert "cc-by-nc" in {n["label"] for n in found[1]["notices"]} and not found[1]["phrases"]
    assert not found[2]["notices"] and found[3]["n_words"] == 0


def test_notices_with_words_put_in_and_versions_told_apart(spark):
    gpl = "dnl under the terms of the GNU General Public License as published by\ndnl the Free Software Foundation; either version {} of the License, or\ndnl (at your option) any later version."
    grant = "Permission is hereby granted, free of charge, to any person obtaining a\ndnl copy of this software and associated documentation files"
    lesser = "under the terms of the GNU Lesser General Public License"
    texts = [gpl.format(2), gpl.format(3), grant, lesser, "word " * 3000 + grant + " word" * 3000 + " " + grant, "granted to any person, free of charge: a copy of the software", grant[:60], ""]
    found = {r["doc_id"]: r["notices"] for r in find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [{n["label"] for n in found[i]} for i in range(8)] == [{"gpl-2"}, {"gpl-3"}, {"mit"}, {"lgpl"}, {"mit"}, set(), set(), set()]
    assert [(n["start"], n["end"], n["match"]) for n in found[4]] == [(3000, 3021, 1.0), (6021, 6042, 1.0)]

"""Packing, mixing, repeated passages, token counts and licences against plain versions."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm import licenses, mixing, packing, repeated_text, simhash, token_counts
from quarry.llm.word_tokens import WordTokenizer

ODD = [None, "", " ", "Don't stop\x1cnow", "Ünïcödé ’quotes’ x² 12½ _a_b", "<|endoftext|> end", "ﬁne İstanbul", "a" * 9000]


def test_word_tokens_equal_the_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    plain, encode = Tokenizer.from_file(path), WordTokenizer(path).encode
    for text in filter(None, [*ODD, "It's!'s __x Γειά σου ΣΑΣ 中文 text́"]):
        ids = plain.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encode(text), "<u4").tolist() == ids


def test_every_character_has_the_ids_of_the_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    plain, encode = Tokenizer.from_file(path), WordTokenizer(path).encode
    texts = [f"Ab{chr(point)}c {chr(point)}" for point in range(0x3000)]
    wanted = [encoding.ids for encoding in plain.encode_batch(texts, add_special_tokens=False)]
    assert [text for text, ids in zip(texts, wanted) if np.frombuffer(encode(text), "<u4").tolist() != ids] == []


@pytest.mark.parametrize("seed", range(5))
def test_lengths_are_all_placed_and_fill_sequences(seed):
    draw = random.Random(seed)
    pieces = {draw.randint(1, 100): draw.randint(1, 9) for _ in range(40)}
    made = packing.combinations_of_lengths(dict(pieces), 100)
    placed: dict[int, int] = {}
    for lengths, times in made:
        assert sum(lengths) <= 100 and times > 0
        for length in lengths:
            placed[length] = placed.get(length, 0) + times
    assert placed == pieces
    total = sum(length * number for length, number in pieces.items())
    alone = sum(number for length, number in pieces.items() if length > 50)
    assert sum(times for _, times in made) <= max(-(-total // 100), alone) * 1.1 + 1


def test_sequences_have_no_gaps(spark):
    rows = [(n, text) for n, text in enumerate([*ODD, *ODD, *("word " * n for n in range(1, 60))])]
    got = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), capacity=64).toPandas()
    assert set(got.doc_id) == {n for n, _ in rows}
    for _, sequence in got.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 64
    for _, document in got.sort_values("piece").groupby("doc_id"):
        assert document.start.tolist() == [0, *document.length.cumsum()[:-1]] and (document.length[:-1] == 64).all()


def test_mix_meets_targets_with_full_sources(spark):
    draw = random.Random(3)
    rows = [(n, "w " * draw.randint(0, 40), draw.choice(["a", "b", "b", "b", "b", None])) for n in range(900)]
    rows += [(900, None, "tiny"), (901, "x " * 5, "tiny")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.copies_to_take(docs).join(docs.select("doc_id", "source"), "doc_id").toPandas().fillna({"source": "~"})
    sizes = got.groupby("source")["size"].sum()
    weights = dict(zip(sorted(sizes.index), (5, 2, 1, 5)))
    full, left = set(), sizes.sum()
    while more := {s for s in set(weights) - full if left * weights[s] / sum(weights[o] for o in set(weights) - full) > 3 * sizes[s]}:
        full |= more
        left = sizes.sum() - 3 * sum(sizes[s] for s in full)
    rest = sum(weights[s] for s in set(weights) - full)
    assert "tiny" in full
    for source, part in got.groupby("source"):
        want = 3 * sizes[source] if source in full else left * weights[source] / rest
        assert part.target.iloc[0] == pytest.approx(want) and part.source_size.iloc[0] == sizes[source]
        assert abs((part.copies * part["size"]).sum() - want) <= 40
        assert part.copies.max() <= 3
    mixed = mixing.mix(docs.withColumn("copies", F.lit("kept"))).groupBy("doc_id").count().collect()
    assert {r.doc_id: r["count"] for r in mixed} == {r.doc_id: r.copies for r in got.itertuples() if r.copies}


def plain_repeats(texts: list[bytes]) -> list[bytes]:
    """What stays when every byte of a repeated 200-byte string goes."""
    places: dict[bytes, list[tuple[int, int]]] = {}
    for n, text in enumerate(texts):
        for at in range(len(text) - 199):
            places.setdefault(text[at : at + 200], []).append((n, at))
    gone = [bytearray(len(text)) for text in texts]
    for found in places.values():
        for n, at in found if len(found) > 1 else ():
            gone[n][at : at + 200] = b"\1" * 200
    return [bytes(byte for byte, cut in zip(text, marks) if not cut) for text, marks in zip(texts, gone)]


def test_repeated_passages_are_cut_to_the_byte(spark, monkeypatch):
    draw = random.Random(8)
    letters = "abcdefgh éß"
    passage, *texts = ("".join(draw.choices(letters, k=k)) for k in (420, 900, 199, 200, 700, 1500))
    texts += [texts[0][:300] + passage[:350] + texts[3], passage, texts[4][10:400] + passage[50:], "ab" * 300, "xyz" * 66, texts[3], "", None]
    texts += ["".join(draw.choices(letters, k=60)) + passage[100:] + str(n) for n in range(12)]
    want = plain_repeats([(text or "").encode() for text in texts])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rest = [repeated_text.hashlib.sha256(text).hexdigest() for text in want]
    # Small limits send the same passages through refined keys and several blocks.
    for limit in (repeated_text.CROWDED, 3):
        monkeypatch.setattr(repeated_text, "CROWDED", limit)
        monkeypatch.setattr(repeated_text, "BLOCK_ROWS", limit)
        got = {r.doc_id: r for r in repeated_text.removal_report(docs).collect()}
        assert [got[n].kept_sha256 for n in range(len(texts))] == rest
        assert all(got[n].n_bytes - got[n].n_removed == len(text) for n, text in enumerate(want))
    cut = {r.doc_id: r.text for r in repeated_text.remove_repeats(docs).collect()}
    assert [cut[n] for n in range(len(texts))] == [None if t is None else w.decode(errors="ignore") for t, w in zip(texts, want)]


def test_only_segments_that_share_enough_around_their_key_are_indexed():
    draw = random.Random(3)
    some = lambda k: bytes(draw.choices(b"abcdefgh", k=k))
    common, segments, keys = some(500), [], []
    for shared in (60, 150, 178, 200, 230, 320, 368):
        for _ in range(40):
            at = draw.randrange(len(common) - shared)
            for text in (some(250) + common[at : at + shared] + some(250), some(250) + common[at : at + shared] + some(250)):
                for start, end, key in zip(*repeated_text.cut(text)):
                    segments.append(text[start:end])
                    keys.append(key)
    segments, firsts = map(list, zip(*dict(zip(segments, keys)).items()))
    keys = np.array(firsts, np.uint64)
    kept = repeated_text.may_match(segments, keys.view(np.int64))
    strings = [{(key, segment[n : n + 200]) for n in range(len(segment) - 199)} for segment, key in zip(segments, firsts)]
    times = Counter(string for own in strings for string in own)
    repeated = np.array([any(times[string] > 1 for string in own) for own in strings])
    of_shared_keys = np.array([Counter(firsts)[key] > 1 for key in firsts])
    assert repeated.any() and kept[repeated].all()
    assert (kept & ~repeated).sum() < (of_shared_keys & ~repeated).sum() / 2


def test_token_counts_follow_edits():
    tokens = token_counts.encoding(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.RANKS))
    draw = random.Random(4)
    for _ in range(60):
        text = "".join(draw.choices(["word", " ", " ", "It's", "\n", "12", "!", "é", "  "], k=draw.randint(0, 900)))
        counted = token_counts.CountedText(text, tokens)
        for _ in range(6):
            start, size = draw.randint(0, len(text) + 3), draw.randint(0, 300)
            new = draw.choice(["", " ", " new words", "x", "\n\n "])
            text = text[:start] + new + text[start + size :]
            counted.replace(start, size, new)
            assert counted.text == text and counted.count == len(tokens.encode_ordinary(text))


def test_licences_are_found_in_place():
    for name, versions in licenses.TEMPLATES.items():
        for notice in versions:
            text = f"Some prose before.\n{notice.upper()}\nMore prose under the sun. {notice}"
            assert [found[0] for found in licenses.notices(text)] == [name, name]
    assert licenses.notices("A driving license is released under the rules of the road, with permission.") == []
    assert licenses.align("a b c d".split(), "x a c b d".split())[0] == (0, 1)


@pytest.mark.parametrize(
    ("notice", "name"),
    [
        ("Licensed under CC BY-SA 4.0", "CC-BY-SA-4.0"),
        ("Licensed under CC BY 3.0", "CC-BY-3.0"),
        ("This work is licensed under the GNU General Public License, version 2.", "GPL-2.0"),
        ("This work is licensed under the GNU Lesser General Public License, version 3.", "LGPL-3.0"),
        ("This library is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License "
         "as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.", "GPL-2.0"),
        ("Licensed under the LGPL v2.1", "LGPL-2.1"),
        ("Released under the BSD 3-Clause License.", "BSD-3-Clause"),
        ("Licensed under the Mozilla Public License, version 2.0", "MPL-2.0"),
        ("Released under the Foo License.", None),
        ("Licensed under CC BY-NC 7.0", None),
    ],
)
def test_related_licences_are_told_apart(notice, name):
    assert [found[0] for found in licenses.notices(f"Prose before. {notice} Prose after.")] == [name] * bool(name)


@pytest.mark.parametrize(
    ("notice", "names"),
    [
        ("SPDX-License-Identifier: MIT", ["MIT"]),
        ("SPDX-License-Identifier: GPL-3.0-or-later", ["GPL-3.0"]),
        ("SPDX-License-Identifier: MIT OR Apache-2.0", ["Apache-2.0", "MIT"]),
        ("This project is licensed under the terms of the MIT license.", ["MIT"]),
        ("Licensed under the GPLv3.", ["GPL-3.0"]),
        ("Licensed under either of Apache License, Version 2.0 or MIT license at your option.", ["Apache-2.0", "MIT"]),
        ("Dual licensed under MIT and Apache 2.0.", ["Apache-2.0", "MIT"]),
        ("Licensed under the Apache License, Version 2.0, by people at MIT.", ["Apache-2.0"]),
    ],
)
def test_everyday_notices_are_found(notice, names):
    assert sorted(found[0] for found in licenses.notices(f"Prose before. {notice} Prose after.")) == names


def test_alignment_equals_an_exhaustive_search():
    draw = random.Random(4)
    for distinct in (True, False):
        for _ in range(200):
            a, b = (draw.sample(range(14), 10) if distinct else draw.choices(range(8), k=10) for _ in range(2))
            longest = [[0] * 11 for _ in range(11)]
            for i in range(10):
                for j in range(10):
                    longest[i + 1][j + 1] = longest[i][j] + 1 if a[i] == b[j] else max(longest[i][j + 1], longest[i + 1][j])
            pairs = licenses.align(a, b)
            assert all(a[i] == b[j] for i, j in pairs) and all(i < k and j < m for (i, j), (k, m) in zip(pairs, pairs[1:]))
            # Words that repeat are no anchors, so a longer alignment may exist only then.
            assert len(pairs) == longest[10][10] if distinct else len(pairs) <= longest[10][10]


def test_documents_with_null_or_shared_ids_stay(spark):
    draw = random.Random(6)
    texts = [" ".join(f"w{draw.randrange(5000)}" for _ in range(80)) for _ in range(12)]
    ids = [None, None, None, 7, 7, 7, 8, 9, 10, 11, 12, 13]
    rows = [(i, text, "one") for i, text in zip(ids, texts)]
    docs = spark.createDataFrame([*rows, (20, texts[7], "one"), (None, texts[8], "one")], "doc_id long, text string, source string")
    kept = [tuple(r) for r in simhash.keep_first_of_each_group(docs).collect()]
    assert sorted(kept, key=str) == sorted(rows, key=str)
    unique = spark.createDataFrame(rows, docs.schema)
    assert sorted(map(tuple, mixing.mix(unique).collect()), key=str) == sorted(rows, key=str)
    rest = repeated_text.remove_repeats(docs).collect()
    assert sorted(r.text for r in rest) == sorted([*(t for n, t in enumerate(texts) if n not in (7, 8)), *[""] * 4])

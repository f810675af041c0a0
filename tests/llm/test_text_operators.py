"""Document operators against plain Python versions on small odd tables."""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from feedlake.llm import segments
from feedlake.llm.language import fit_languages, identify_language
from feedlake.llm.packing import pack_documents
from feedlake.llm.quality import fit_quality, judge_quality, keep_good
from feedlake.llm.queries import best_segmentations
from feedlake.llm.repeats import _repeated_starts, cut_repeats, remove_repeats
from feedlake.llm.segments import Lattice, PieceEncoder, decode_pieces, default_pieces, encode_pieces
from feedlake.llm.similar import _block_pairs, _in_blocks, one_per_group, similar_groups
from feedlake.llm.tokens import default_vocabulary

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _groups(texts) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in texts:
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    return {i: (len(sets[i]), root[i]) for i in sets}


def test_groups_match_comparing_all_pairs(documents, texts):
    got = {r[0]: (r[1], r[2]) for r in similar_groups(documents).collect()}
    assert got == _groups(texts)


def test_blocks_out_of_reach_are_not_paired(spark):
    entries = [(1, size, at) for size in range(5, 400, 3) for at in range(0, size // 5 + 1, 2)]
    lists = _in_blocks(spark.createDataFrame(entries, "token long, size int, position int"))
    block = {(r["size"], r.position): r.block for r in lists.collect()}
    paired = {(r.block, r.other) for r in _block_pairs(lists, 80).collect()}
    for _, a, at_a in entries[::7]:
        for _, b, at_b in entries[::5]:
            if 5 * a >= 4 * b and 5 * b >= 4 * a and 180 * min(a - at_a, b - at_b) >= 80 * (a + b):
                assert (block[a, at_a], block[b, at_b]) in paired
    assert len(paired) < len(set(block.values())) ** 2 / 4


def test_one_document_of_each_group_stays(documents, texts):
    kept = one_per_group(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({root for _, root in _groups(texts).values()})


def test_repeats_match_comparing_all_windows(documents, texts):
    first: dict[tuple, int] = {}
    for i, text in texts:
        w = WORD.findall(text or "")
        for k in range(len(w) - 49):
            first.setdefault(tuple(w[k:k + 50]), i)
    want = {}
    for i, text in texts:
        w = WORD.findall(text or "")
        gone = {j for k in range(len(w) - 49) if first[tuple(w[k:k + 50])] < i for j in range(k, k + 50)}
        want[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    assert {r[0]: tuple(r[1:]) for r in remove_repeats(documents).collect()} == want
    cut = {r.doc_id: r.text for r in cut_repeats(documents).collect()}
    assert cut == {i: want[i][2] if want[i][1] else text for i, text in texts if not want[i][1] or want[i][2]}


def test_copied_passages_are_stored_as_runs(spark):
    base = [f"w{k * k % 997}" for k in range(400)]
    texts = [(i, " ".join([*base[:i * 7], f"edit{i % 4}", *base[i * 7:]] if i % 3 else base)) for i in range(1, 41)]
    held = []

    def stage(df):
        held.append(df.cache().count())
        return df

    starts = _repeated_starts(spark.createDataFrame(texts, "doc_id long, text string"), "doc_id", "text", 50, stage).collect()
    seen, want = set(), {}
    for i, text in texts:
        w = text.split(" ")
        own = [tuple(w[k:k + 50]) for k in range(len(w) - 49)]
        want[i] = {j for k, window in enumerate(own) if window in seen for j in range(k, k + 50)}
        seen.update(own)
    assert {r.id: {j for k in r.starts for j in range(k, k + 50)} for r in starts} == {i: gone for i, gone in want.items() if gone}
    assert max(held) < 40 * 350 / 2  # all documents have over 40 * 350 windows


def test_packing_keeps_every_id_in_few_full_sequences(documents, texts):
    tokenizer = Tokenizer.from_file(default_vocabulary())
    rows = pack_documents(documents, capacity=256).orderBy("sequence_id", "offset").collect()
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in texts}
    end: Counter = Counter()
    for r in rows:
        piece = ids[r.doc_id][r.start:r.start + r.length]
        assert len(piece) == r.length and r.start == 256 * r.piece
        assert zlib.crc32(b"".join(x.to_bytes(4, "little") for x in piece)) == r.ids_crc32
        assert r.offset == end[r.sequence_id]
        end[r.sequence_id] += r.length
    assert sum(end.values()) == sum(map(len, ids.values())) and max(end.values()) <= 256
    assert len(end) <= 1.1 * sum(end.values()) / 256 + 1


def test_segmentations_match_listing_all_of_them():
    pieces = {"a": (1, -3.0), "b": (2, -2.5), "ab": (3, -4.0), "ba": (4, -4.5), "aba": (5, -8.0)}
    lattice = Lattice(pieces, list(range(100, 356)))

    def cuts(text: str) -> list[tuple[float, tuple[int, ...]]]:
        if not text:
            return [(0.0, ())]
        known = [(text[k:], *pieces[text[:k]]) for k in range(1, min(3, len(text)) + 1) if text[:k] in pieces]
        return [(score + more, (i, *ids)) for rest, i, score in known for more, ids in cuts(rest)]

    best = lattice.best("ababab", 6)
    assert [s for s, _ in best] == sorted((s for s, _ in cuts("ababab")), reverse=True)[:6]
    assert len(set(best)) == 6


def test_short_parts_are_segmented_together(monkeypatch):
    encoder = PieceEncoder(default_pieces(), 1)
    words = ["plain", "words", "été", "漢字", "a_b", "\U0001f9ff", "x" * 2000, "don't", "1234.5"]
    data = np.frombuffer("".join(words).encode(), np.uint8)
    ends = np.cumsum([len(w.encode()) for w in words])
    starts = np.concatenate(([0], ends[:-1]))
    expected = [encoder.lattice.top(w) for w in words]
    passes, top = [], encoder.lattice.top
    monkeypatch.setattr(encoder.lattice, "top", lambda text: passes.append(text) or top(text))
    found = encoder._tops(data, starts, ends)
    ids = [tuple(found.flat[b:b + n].tolist()) for b, n in zip(found.begin, found.size, strict=True)]
    assert list(zip(found.score.tolist(), found.loss.tolist(), ids, strict=True)) == expected
    assert set(passes) <= {"漢字", "\U0001f9ff", "x" * 2000}  # a rare character, or a long part


def test_workers_hold_little_at_a_time(monkeypatch):
    texts = ["some words that are encoded together " * 1000] * 20
    rows = pa.RecordBatch.from_arrays([pa.array(range(20)), pa.array(texts)], ["id", "text"])
    encoded = list(segments._encoded(default_pieces(), 2)(iter([rows])))
    assert max(batch.num_rows for batch in encoded) <= 2 * 8
    segments.piece_encoder.cache_clear()
    monkeypatch.setattr(segments, "PieceEncoder", None)  # its tables are large, and spelling texts needs none of them
    spelled = [t for batch in segments._decoded(default_pieces())(iter(encoded)) for t in batch["text"].to_pylist()]
    assert spelled == [t for t in texts for _ in range(2)]


def test_whole_texts_have_the_best_of_all_segmentations(spark):
    model = SentencePieceProcessor(model_file=default_pieces())
    scores = {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size())}

    def cuts(text: str) -> list[float]:
        if not text:
            return [0.0]
        ends = [k for k in range(1, len(text) + 1) if text[:k] in scores]
        return [scores[text[:k]] + rest for k in ends for rest in cuts(text[k:])]

    texts = ["a", "to be", "an ant, an ant", "banana", "is it so", "été à", "a  b"]
    rows = encode_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), n=8).collect()
    for i, text in enumerate(texts):
        found = sorted((r["rank"], r.score) for r in rows if r.doc_id == i)
        expected = sorted(cuts("▁" + text.replace(" ", "▁")), reverse=True)[:8]
        assert [s for _, s in found] == pytest.approx(expected)
        assert len({tuple(r.ids) for r in rows if r.doc_id == i}) == len(expected)


def test_pieces_spell_the_text_again(documents, texts):
    rows = decode_pieces(encode_pieces(documents, n=3)).collect()
    assert {(r.doc_id, r.text) for r in rows} == {(i, t or "") for i, t in texts}
    scores = defaultdict(list)
    for r in sorted(rows, key=lambda r: r["rank"]):
        scores[r.doc_id].append(r.score)
    assert all(s == sorted(s, reverse=True) for s in scores.values())


def test_documents_have_eight_best_segmentations(spark, sf0001):
    found = defaultdict(list)
    for r in best_segmentations(spark, sf0001).orderBy("doc_id", "rank").collect():
        found[r.doc_id].append(r)
    assert max(map(len, found.values())) == 8
    for rows in found.values():
        assert [r.score for r in rows] == sorted((r.score for r in rows), reverse=True)
        assert len({r.ids_hash for r in rows}) == len(rows) and len({r.text_sha256 for r in rows}) == 1


def test_languages_of_held_out_texts(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").withColumn("held", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    found = identify_language(docs, fit_languages(docs.where("not held"))).join(docs, "doc_id").where("held and lang is not null")
    assert found.where("lang = lang_pred").count() >= 0.9 * found.count()


def test_quality_separates_labelled_texts(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    model = fit_quality(docs.where("doc_id % 2 = 0"), labels)
    judged = judge_quality(docs.where("doc_id % 2 = 1"), model).join(labels.withColumnRenamed("quality", "good"), "doc_id")
    judged = judged.where("not base_failed")
    assert judged.where("kept = (good = 1)").count() >= 0.95 * judged.count()


def _statistics(text: str | None) -> tuple[int, ...]:
    found, lines, seen = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)], set()
    runs = Counter(tuple(found[k:k + 3]) for k in range(len(found) - 2))
    repeated = {j for k in range(len(found) - 2) if runs[tuple(found[k:k + 3])] > 1 for j in range(k, k + 3)}
    copies = sum(x in seen or seen.add(x) is not None for x in lines)
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), copies, len(repeated)


def test_all_statistics_beside_empty_and_broken_off_texts(spark, texts):
    # Lines that repeat, end in a break or follow an empty text, made up for the test.
    odd = [None, "", "a b\na b", "\n", "a b\n", "a b", None, "x\n\nx\ny\n", "x", "\n\n", "é # % é\r\né # % é\r\n", "", "", "a b a b a b"]
    rows = texts + [(100 + i, t) for i, t in enumerate(odd)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in judge_quality(docs, None).collect()}
    assert got == {i: _statistics(t) for i, t in rows}


def test_special_tokens_keep_their_ids(spark):
    # Strings of special tokens inside texts, made up for the test.
    odd = ["a<|endoftext|>b", "<|startoftext|> X <|ENDOFTEXT|>", "<|endof", "text|>", "<|endoftext|><|endoftext|>", "1<|endoftext|>", "<|<|endoftext|>|>"]
    tokenizer = Tokenizer.from_file(default_vocabulary())
    docs = spark.createDataFrame(list(enumerate(odd)), "doc_id long, text string").coalesce(1)
    for r in pack_documents(docs).collect():
        ids = tokenizer.encode(odd[r.doc_id], add_special_tokens=False).ids + [1]
        assert (r.length, r.ids_crc32) == (len(ids), zlib.crc32(b"".join(x.to_bytes(4, "little") for x in ids)))


def test_statistics_of_odd_texts(documents, texts):
    rows = {r.doc_id: r for r in judge_quality(documents, None).collect()}
    assert all(rows[i].n_words == len(WORD.findall(t or "")) for i, t in texts)
    lines = next(i for i, t in texts if t and t.startswith("line"))
    assert (rows[lines].n_dup_lines, rows[lines].n_repeat_words) == (5, 18)
    assert keep_good(documents, None).count() == sum(r.kept for r in rows.values())


def test_empty_tables_give_empty_results(nothing, spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert fit_quality(nothing, labels) is None and fit_languages(nothing) is None
    results = [similar_groups(nothing), remove_repeats(nothing), pack_documents(nothing), encode_pieces(nothing),
               judge_quality(nothing, None), identify_language(nothing, None)]
    assert [r.count() for r in results] == [0] * len(results)

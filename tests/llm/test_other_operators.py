"""Surrogates, page text, vector neighbours and shards on small made-up rows."""

from __future__ import annotations

import time
import zlib

import numpy as np
from pyspark.sql import functions as F

from feedlake.llm.neighbours import nearest_neighbours
from feedlake.llm.ordering import slots, write_training_order
from feedlake.llm.page_samples import labelled_pages
from feedlake.llm.pages import extract_main_text, fit_field, leaf_blocks, main_blocks
from feedlake.llm.surrogates import replace_personal_data


def test_surrogates_keep_type_and_coreference(spark):
    # All names, numbers and addresses are made up for this test.
    texts = [
        "Mr. Adam Zuber met Ms. Kim Orlow. Zuber said: call +1 (017) 555-7713 or mail a.b1@mail7.example.com.",
        "Mr. Zuber, 192.168.1.20, card 4845168114407329, token 9b0b3c6a43eb78aa99cbd7049c572391524f37a8", None, "", "No data 1.2.3",
    ]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, found int")
    got = {r.doc_id: r for r in replace_personal_data(docs, "secret").collect()}
    assert [got[i].n_replaced for i in range(5)] == [7, 4, 0, 0, 0]
    assert [got[i].text for i in (2, 3, 4)] == texts[2:]
    name = got[1].text.split(",")[0].removeprefix("Mr. ")
    assert got[0].text.count(name) == 2 and "Zuber" not in got[0].text
    assert "+1 (" in got[0].text and "@" in got[0].text and "555-7713" not in got[0].text
    assert replace_personal_data(docs, "other").where("doc_id = 1").first().text != got[1].text


def test_personal_data_after_long_runs_of_alike_parts(spark):
    # Made-up texts: capitalised words, titles, initials and parts of a host name in runs of many thousands.
    runs = ["Upper Case " * 5000, "Dr. " * 9000 + "Quentzal ", "Dr. " + "A. " * 9000 + "Quentzal ", "x@" + "y." * 9000 + "org "]
    docs = spark.createDataFrame([(i, f"{run}, 555-123-4567") for i, run in enumerate(runs)], "doc_id long, text string")
    got = replace_personal_data(docs, "secret").orderBy("doc_id").collect()
    assert [r.n_replaced for r in got] == [1, 2, 2, 2]
    assert not any("Quentzal" in r.text or "x@" in r.text or "555-123-4567" in r.text for r in got)
    assert got[0].text.startswith(runs[0])


def test_personal_data_in_many_formats(spark):
    # All names, numbers and addresses are made up for this test.
    private = [
        "555 123 4567", "020 7946 0958", "5551234567", "(020) 7946 0958", "+44 (0)20 7946 0958", "01 23 45 67 89", "030/1234567",
        "98765 43210", "123-45-6789", "123 45 6789", "AB 12 34 56 C", "12345678Z", "123.456.789-09", "11010519491231002X",
        "2345 6789 0123", "2001:db8::8a2e:370:7334", "fe80::1ff:fe23:4567:890a", "2001:0db8:85a3:0000:0000:8a2e:0370:7334",
        "13812345678", "DE89 3704 0044 0532 0130 00", "GB29NWBK60161331926819",
    ]
    plain = [
        "on 01.02.2024 12:30 and 2024-01-02 10:30", "at 1700000000", "pi is 3.0123456789", "x[1::2] or std::abs",
        "2001 2002 2003", "The White House", "1,234,567,890 people", "Hotel 12 34",
    ]
    texts = [f"It is {v}, they said." for v in private] + plain + ["Phone: 612 345 678.", "Mr. White"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r for r in replace_personal_data(docs, "secret").orderBy("doc_id").collect()]
    assert [r.text for r in got if r.n_replaced != 1] == plain
    for value, row in zip(private, got, strict=False):
        assert value not in row.text and row.text.startswith("It is ") and row.text.endswith(", they said.")
        shape = [c if not c.isalnum() else "" for c in value]
        assert [c if not c.isalnum() else "" for c in row.text[6:-11]][:len(shape)] == shape


def test_announced_numbers_and_passwords(spark):
    # Made-up values for this test.
    texts = {"My SSN 123456789.": "123456789", "password: hunter2, ok": "hunter2", "Passwort = geheim77": "geheim77"}
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r.text for r in replace_personal_data(docs, "secret").collect()]
    assert len(got) == 3 and not any(v in t for t in got for v in texts.values())
    assert sorted(t.split()[0] for t in got) == ["My", "Passwort", "password:"]


def test_names_without_gendered_titles(spark):
    # All names are made up for this test.
    texts = [
        "Mr. Zuber", "Dr. Adam Zuber", "We met Adam Zuber. Zuber left.", "Mr. Zuber left. We met Ottilwin Zuber.", "Prof. Dr. Kim B. Orlow",
        "Herr Dr. Zuber", "Dr. A. Zuber", "We met Kim Orlow.", "We met Emma Vandorf.",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r.text for r in replace_personal_data(docs, "secret").orderBy("doc_id").collect()]
    family, given = got[0].removeprefix("Mr. "), got[1].split()[1]
    kim, orlow = got[4].split()[2], got[4].split()[4]
    assert not {"Zuber", "Adam", "Kim", "Orlow"} & {family, given, kim, orlow}
    assert got[:8] == [
        f"Mr. {family}", f"Dr. {given} {family}", f"We met {given} {family}. {family} left.", f"Mr. {family} left. We met Ottilwin {family}.",
        f"Prof. Dr. {kim} B. {orlow}", f"Herr Dr. {family}", f"Dr. A. {family}", f"We met {kim} {orlow}.",
    ]
    assert "Emma" not in got[8] and "Vandorf" not in got[8]


def test_titled_names_leave_ordinary_words_of_other_texts(spark):
    # All names are made up for this test.
    texts = ["Dr. House and Mr. Brown came.", "The White House is in Brown County, near the Old House.", "Dr. Ottilwin Zuber", "Here is Ottilwin Zuber."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r.text for r in replace_personal_data(docs, "secret").orderBy("doc_id").collect()]
    assert got[1] == texts[1] and "House" not in got[0] and got[3] == f"Here is {got[2].removeprefix('Dr. ')}." and "Zuber" not in got[2]


def test_short_addresses_run_out_of_their_shape(spark):
    # Made-up addresses, more than there are surrogates of their shape.
    docs = spark.range(3380).select(F.format_string(
        "%s@%s.x%s", F.chr(97 + F.col("id") % 26), F.chr(97 + F.floor(F.col("id") / 26) % 26), F.chr(97 + F.floor(F.col("id") / 676))
    ).alias("text"))
    got = replace_personal_data(docs, "k").select("text")
    assert got.distinct().count() == 3380 and got.intersect(docs).isEmpty()


def test_many_names_stay_distinct(spark):
    docs = spark.range(6000).select(F.format_string("Mr. A%s", F.translate(F.col("id").cast("string"), "0123456789", "bcdefghijk")).alias("text"))
    assert replace_personal_data(docs, "k").select("text").distinct().count() == 6000


def test_page_text_of_unseen_layouts(spark):
    field = fit_field(labelled_pages(200), rounds=100)
    html = (
        '<html><head><title>T</title><script>var a="<p>no</p>";</script></head><body><nav><a href=x>Home</a></nav>'
        "<article><h1>Head &amp; more</h1><p>A first sentence\n of the story.<p>A second <b>bold</b>one, left open."
        '</article><!-- note --><footer>&copy; Someone</footer>'
    )
    assert main_blocks(html, field) == ["Head & more", "A first sentence of the story.", "A second boldone, left open."]
    assert leaf_blocks("<style>p{}</style>") == [] and main_blocks("", field) == []
    pages = spark.createDataFrame([(1, "u", html, 0), (2, None, None, 0), (2, None, None, 0)], "page_id long, url string, html string, text int")
    assert sorted(r.n_chars for r in extract_main_text(pages, field).collect()) == [0, 0, 71]


def test_neighbours_match_comparing_all(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(600, 8)).astype(np.float32)
    vectors[50:90] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (1000, [0.0] * 8), (1100, [float("nan")] * 8)]
    found = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0)
    got = {(r.query_id, r["rank"]): r.vec_id for r in found.collect()}
    right = 0
    for q in range(0, 600, 50):
        distance = np.sqrt(np.square(vectors.astype(float) - vectors[q].astype(float)).sum(axis=1))
        distance[q] = np.inf
        right += sum(got[q, k + 1] == v for k, v in enumerate(np.lexsort((np.arange(600), distance))[:10]))
    assert len(got) == 120 and right >= 114


def test_slots_are_a_permutation_per_key():
    for n in (1, 2, 5, 1000):
        assert sorted(slots(np.arange(n), n, "k").tolist()) == list(range(n))
    assert slots(np.arange(1000), 1000, "a").tolist() != slots(np.arange(1000), 1000, "b").tolist()


def test_shards_hold_every_sequence_at_its_place(documents, tmp_path):
    rows = write_training_order(documents, "k", tmp_path.as_uri(), length=64, per_shard=20).collect()
    assert sorted(r.slot for r in rows) == list(range(len(rows)))
    shards = [p.read_bytes() for p in sorted(tmp_path.glob("shard-*.bin"))]
    assert sum(map(len, shards)) == 128 * len(rows)
    for r in rows:
        assert zlib.crc32(shards[r.shard][r.byte_offset:r.byte_offset + 128]) == r.ids_crc32


def test_stray_quotes_stay_inside_their_tags():
    # Made-up tags with quotes where none belong.
    cases = {
        '<p title="5" x"> Hello': "Hello", "<p title=don't>It's</p>": "It's", "<p 'a>b": "b", '<p a="x>y">z': "z", '<p a = "1"b>c': "c",
        '<p a="never closed>d</p>': "d", "1 < 2 <b>or</b> 3 > 2": "1 < 2 or 3 > 2", "x <a ": "x <a", "<p/>q": "q", "<p a=>r": "r",
    }
    assert {html: " ".join(b.text for b in leaf_blocks(html)) for html in cases} == cases


def test_odd_pages_take_linear_time():
    # A megabyte of markup that is never closed, made up for the test.
    for part in ("<a ", "<select>", "<button>x", "<div>a", "<p>b</i></u>", "</div>", "<div></x>", '<p a="', "<!-", "<li>c<td>", "<"):
        html = part * (1_000_000 // len(part))
        start = time.process_time()
        leaf_blocks(html)
        assert time.process_time() - start < 5, part


def test_operators_on_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert replace_personal_data(docs, "k").count() == 0
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest_neighbours(vectors, F.lit(True)).count() == 0
    assert write_training_order(docs, "k").count() == 0

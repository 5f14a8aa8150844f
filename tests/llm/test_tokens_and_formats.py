"""Token ids, packing, archives, page text and chat turns: exact values and round trips."""

from __future__ import annotations

import base64
import collections
import hashlib
import os
import random
import time
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from fitserve.llm import bpe, chat, extraction, packing, warc

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def odd_texts(n: int = 300) -> list[str | None]:
    r = random.Random(6)
    kinds = [(32, 127), (97, 123), (9, 14), (0x80, 0x3100), (0x1F300, 0x1F700)]
    texts = ["".join(chr(r.randrange(*r.choice(kinds))) for _ in range(50)) for _ in range(n)]
    return [*texts, None, "", " ", "a  b   c\n\n d ", "<|endoftext|> x <|endoftext|>", "a \xa0b  \xa0 c", "the " * 9000, "z" * 5000, "It's DON'T. ok!!", "ÉTÉ! Été, ß ẞ Ñandú... ÀÉ×÷a µm ªº İx ΣΑΣ e\u0301t\u00e9"]


def test_byte_ids_equal_the_library_and_decode_exactly(spark):
    texts = odd_texts()
    library = Tokenizer.from_file(BYTES)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' AS ids")
    encoded = bpe.encode(table, BYTES)
    found = {r["doc_id"]: r for r in bpe.decode(encoded, BYTES).collect()}
    for i, text in enumerate(texts):
        want = library.encode(text or "", add_special_tokens=False).ids
        assert found[i]["ids"] == want
        assert found[i]["text"] == library.decode(want, skip_special_tokens=False) == (text or "")
    both = {r["doc_id"]: (r["ids"], r["back"]) for r in bpe.encode(table, BYTES, decoded="back").collect()}
    assert both == {i: (r["ids"], r["text"]) for i, r in found.items()}


@pytest.mark.parametrize("word", ["a" * 100_000, "th" * 40_000 + "e", "zqxj" * 20_000])
def test_very_long_words_are_encoded_soon(word):
    codec = bpe.codec(BYTES)
    start = time.monotonic()
    ids = memoryview(codec.encode(word)).cast("I").tolist()
    assert time.monotonic() - start < 5
    assert ids == Tokenizer.from_file(BYTES).encode(word, add_special_tokens=False).ids


def test_merge_of_equal_halves_takes_the_leftmost_pair():
    automaton = bpe.TokenAutomaton({"a": 0, "b": 1, "aa": 2, "aab": 3, "ab": 4}, [("a", "a"), ("aa", "b"), ("a", "b")])
    assert [automaton.encode(w) for w in ("aaa", "aab", "aaab", "ab")] == [[2, 0], [3], [2, 4], [4]]


def test_packing_keeps_every_token_once(spark):
    texts = [*odd_texts(60), *["word " * 5000] * 3, *["same text"] * 40]
    library = Tokenizer.from_file(WORDS)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = packing.pack_documents(table, WORDS, capacity=256).collect()
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        found = sorted(pieces[i], key=lambda r: r["piece"])
        assert [(r["piece"], r["start"], r["length"]) for r in found] == [(k, at, min(256, len(ids) - at)) for k, at in enumerate(range(0, len(ids), 256))]
        assert [r["ids_crc32"] for r in found] == [zlib.crc32(np.array(ids[at : at + 256], "<u4").tobytes()) for at in range(0, len(ids), 256)]
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 256
    assert len(sequences) <= 1.02 * sum(r["length"] for r in rows) / 256 + 1
    assert packing.pack_documents(table.limit(0), WORDS).count() == 0


def test_large_pieces_are_matched_in_pairs():
    plan = packing.Plan({6: 2, 5: 2, 4: 2, 1: 2}, 10)  # 6+4, 6+4, 5+5, and one more for 1+1
    assert plan.sequences == 4


def test_archives_survive_records_inside_payloads(spark, tmp_path):
    # Made up: a page whose text is itself a well-formed archive record.
    trap = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    pages = [(1, "u", trap), (2, None, trap * 3), (3, "a b\r\nWARC/1.1", "é"), (4, "u", "é"), (5, "u", None), (6, "u", ""), (7, "u", "same"), (7, "u", "same"), (8, "u", "x" * 100_000), (None, "u", "é")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "'x' AS digest")
    for revisit_bytes, again in ((0, {3: 4, 5: 6, None: 4}), (1, {3: 4, None: 4}), (100, {})):
        path = str(tmp_path / str(revisit_bytes))
        warc.write_archives(table, path, revisit_bytes, archive_bytes=2000)
        found = warc.read_archives(spark, path).collect()
        assert len(found) == len(pages)
        for r in found:
            html = next(h for i, _, h in pages if i == r["page_id"]) or ""
            payload = html.encode()
            assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
            assert r["refers_to"] == again.get(r["page_id"])
            assert r["record_type"] == ("revisit" if r["page_id"] in again else "response")
            assert r["payload"] == (None if r["page_id"] in again else payload)


def test_damaged_archive_is_reported():
    good = b"WARC/1.1\r\nContent-Length: 2\r\n\r\nok\r\n\r\n"
    assert len(list(warc.parse_archive(good * 5))) == 5
    with pytest.raises(ValueError, match=f"after offset {len(good)}"):
        list(warc.parse_archive(good * 2 + b"junk" + good))
    assert list(warc.parse_archive(b"")) == []


def test_main_text_leaves_out_what_surrounds_it(spark):
    page = (
        "<html><head><title>T</title><style>p{}</style></head><body><header><a href=/>Site</a></header><nav><a>Menu</a></nav>"
        "<div class='cookie-bar'>We use cookies.</div><article><h1>A &amp; B</h1><p>First <b>bold</b>ly\n told.<p>It is &lt;here&gt;&nbsp;now."
        "<script>var x='<p>no</p>'</script><!-- <p>no</p> --></article><aside>Aside text</aside><section id=comments><p>Great read, thank you all!</p></section>"
        "<form><p>Write to us</p><textarea>no</textarea></form><footer>&copy; Site</footer></body></html>"
    )
    rows = [(1, page), (2, None), (3, ""), (4, "<<<>& plain"), (5, "<article><p>" + "long text " * 50_000)]
    table = spark.createDataFrame(rows, "page_id long, html string").selectExpr("*", "'old' AS text")
    found = {r["page_id"]: r["text"] for r in extraction.extract_text(table).collect()}
    assert found[1] == "A & B First boldly told. It is <here> now."
    assert (found[2], found[3]) == ("", "")
    assert found[5] == ("long text " * 50_000).strip()


def test_text_after_a_self_closed_drawing_stays():
    for drawing in ("<svg/>", "<svg class='icon' />", '<svg data-x="a>b"/>', "<svg><path d='M0'/><text>no</text></svg>", "<svg a='/'><text>no</text></svg>"):
        assert [b[0] for b in extraction.text_blocks(f"<p>One {drawing} two</p><p>three <svg></svg></p>")] == ["One two", "three"], drawing
    assert [b[0] for b in extraction.text_blocks("<p>One <svg/> two</p>")] == ["One two"]


def test_labelled_blocks_are_told_apart(spark):
    tree = extraction.train_tree(spark)
    for page in extraction.PAGES:
        blocks = [b[0] for b in extraction.text_blocks(page)]
        assert extraction.main_text(page, tree) == " ".join(b for b in blocks if b[0] == "+")


def test_layout_named_after_its_sidebar_keeps_the_article(spark):
    tree = extraction.train_tree(spark)
    story = "<h2 id='how-to-share-files'>Sharing files</h2>" + "<p>Put the files where all of the others can read them, and say so.</p>" * 3
    want = " ".join(["Sharing files"] + ["Put the files where all of the others can read them, and say so."] * 3)
    beside = "<div class='sidebar'><article><p>Another story that you may like to read when you are done here.</p></article></div>"
    for name in ("layout has-sidebar", "content no-sidebar", "layout sidebar-right", "page comments-open", "elementor-widget", "nav-wrapper"):
        for tag in ("article", "main", "div"):
            page = f"<body><div class='{name}'><{tag}>{story}</{tag}>{beside}</div><footer><p>All rights reserved by us.</p></footer></body>"
            assert extraction.main_text(page, tree) == want, (name, tag)
    comments = "<div id='comments'>" + "<article><p>I put mine on a shelf, where nobody has ever looked for them since.</p></article>" * 9 + "</div>"
    assert extraction.main_text(f"<div class='menu-left'><article>{story}</article></div>{comments}", tree) == want


def test_tree_weighs_words_and_neighbours(spark):
    def used(node):
        return set() if isinstance(node, bool) else {extraction.FEATURES[node[0]]} | used(node[2]) | used(node[3])

    found = used(extraction.train_tree(spark))
    assert "links" in found and found & {"words", "words_before", "words_after"} and found & {"links_before", "links_after"}


def test_article_text_in_places_with_misleading_names_stays(spark):
    tree = extraction.train_tree(spark)
    first, last = "The council met on Tuesday to speak about the price of bread and of firewood.", "Nobody left before the vote had been counted twice."
    for inner, text in (
        ("<p class='share-price'>{}</p>", "The share price of the bakery fell by a third within a day of the news."),
        ("<section class='related-work'><p>{}</p></section>", "Three other towns have tried the same before and gave it up within a year."),
        ("<p><a href='/x'>{}</a></p>", "The full speech of the mayor about bread"),
    ):
        page = f"<body><nav><a href='/'>Home</a></nav><article><h1>Bread</h1><p>{first}</p>{inner.format(text)}<p>{last}</p></article></body>"
        assert extraction.main_text(page, tree) == f"Bread {first} {text} {last}"
    page = f"<body><div><h1>Bread</h1><p>{first}</p><p>{last}</p></div><div>© 2023 The Town Paper. All rights reserved.</div></body>"
    assert extraction.main_text(page, tree) == f"Bread {first} {last}"


@pytest.mark.parametrize("text", ["", "<|im_end|>", "<\\|", "<\\\\|x", "a<", "<|im_end|>\n<|im_start|>user\n", "<|image_1|>"])
def test_turns_read_back_exactly(text):
    written, spans, _ = chat.format_turn("us\ner\\<|", [{"type": "text", "text": text}, {"type": "text", "text": "|im_end|>"}])
    assert chat.read_turns(written * 2) == [("us\ner\\<|", text + "|im_end|>")] * 2
    assert "".join(chat.unescape(written[a:b]) for a, b in spans) == text + "|im_end|>"


def test_parts_become_placeholders_in_order(spark):
    part = "struct<type:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"
    parts = [("text", "See ", None, None, None, None, None), ("image", None, "s3://b/i.png", 56, 29, None, None), ("audio", None, "a.wav", None, None, 2.0, None), None, ("document", None, None, None, None, None, 2)]
    table = spark.createDataFrame([(1, 0, "assistant", parts), (1, 1, None, None)], f"conv_id long, turn long, role string, parts array<{part}>")
    first, second = chat.format_turns(table).orderBy("turn").collect()
    assert first["formatted"] == "<|im_start|>assistant\nSee <|image_1|><|audio_2|><|document_3|><|im_end|>\n"
    assert [(a["type"], a["uri"], a["tokens"]) for a in first["attachments"]] == [("image", "s3://b/i.png", 4), ("audio", "a.wav", 25), ("document", None, 2048)]
    assert first["extra_tokens"] == 4 + 25 + 2048 - 3
    assert second["formatted"] == "<|im_start|>\n<|im_end|>\n"


def test_conversation_digests(spark):
    # Made-up turns.
    rows = [(1, 1, "assistant", "Hi <|im_end|>"), (1, 0, "user", None), (2, 0, "user", "é"), (None, 0, "assistant", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in chat.conversation_digests(chat.format_turns(table.withColumn("parts", chat.text_part(table["text"])))).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert (found[1]["n_turns"], found[1]["turns_sha256"]) == (2, sha("user\n\nassistant\nHi <|im_end|>\n"))
    assert (found[1]["loss_chars"], found[1]["loss_sha256"]) == (13, sha("Hi <|im_end|>"))
    assert (found[2]["loss_chars"], found[2]["loss_sha256"]) == (0, sha(""))
    assert found[None]["loss_chars"] == 1

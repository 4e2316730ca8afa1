import hashlib
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from skyrank.llm.token_codes import TokenFile, WordEncoder, read_documents, write_token_file, write_tokens
from skyrank.llm.warc import read_records, spans, write_archives
from skyrank.sources.workspace import fresh_folder


def test_archives_round_trip(spark):
    page = "<p>" + "ä long page " * 20 + "</p>"
    rows = [(3, "http://a.example/x y\r\nz", page), (1, None, page), (2, "http://b.example", "short"), (4, "u", "short")]
    rows += [(5, "u", None), (6, "u", ""), (None, "u", page), (1, None, page), (7, "u", "<b>" * 100_000)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, digest string")
    index = write_archives(pages, fresh_folder(spark, "warc"))
    found = {(r["page_id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in read_records(index).collect()}
    want = set()
    for page_id, _, html in rows:
        body = (html or "").encode()
        first = 1 if html == page and page_id != 1 else None
        want.add((page_id, len(body), hashlib.sha256(body).hexdigest(), "response" if first is None else "revisit", first))
    assert found == want
    assert index.count() == len(rows)
    some = read_records(index.where("page_id in (2, 7)")).collect()
    assert {(r["page_id"], bytes(r["payload"]).decode()) for r in some} == {(2, "short"), (7, "<b>" * 100_000)}
    assert read_records(write_archives(pages.limit(0), fresh_folder(spark, "warc"))).count() == 0


def test_neighbouring_records_are_read_together():
    places = [("a", 0, 10), ("a", 10, 5), ("a", 1_000_000, 5), ("b", 0, 1)]
    assert [(f, a, b, len(w)) for f, a, b, w in spans(places)] == [("a", 0, 15, 2), ("a", 1_000_000, 1_000_005, 1), ("b", 0, 1, 1)]


@pytest.mark.parametrize("top", [1, 200, 300, 70_000, 20_000_000])
def test_any_token_is_addressable(tmp_path, top):
    ids = np.random.default_rng(top).integers(0, top, 3000).astype(np.uint32)
    write_token_file(str(tmp_path / "x"), [8, None], [1000, 2000], ids)
    read = TokenFile(str(tmp_path / "x"))
    assert read.doc_ids == [8, None] and read.doc_starts.tolist() == [0, 1000, 3000]
    assert (read.tokens(0, 3000) == ids).all()
    for first, end in [(0, 1), (511, 513), (512, 1024), (7, 2999), (2999, 3000), (5, 5)]:
        assert read.tokens(first, end).tolist() == ids[first:end].tolist()


def test_token_files_hold_what_the_tokenizer_gives(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    texts = ["It's 9 o'clock, HE said... 'S.", None, "", "ΑΣ. ́a Á ß ñ.", "a <|endoftext|> b", "\x1c\xa0x\x0by", "word " * 9000, "It's"]
    rows = [(9 - i, t, "x") for i, t in enumerate(texts)] + [(None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string")
    found = read_documents(write_tokens(docs, fresh_folder(spark, "tokens"), path, 1)).collect()
    start, want = 0, []
    for doc_id, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, found), key=lambda r: r[1]) == want
    assert read_documents(write_tokens(docs.limit(0), fresh_folder(spark, "tokens"), path, 1)).count() == 0


def test_decomposed_capitals_get_the_tokenizers_ids():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain, encode = Tokenizer.from_file(path), WordEncoder(path)
    for text in ("H\u0331a", "J\u030c", "T\u0308", "W\u030a", "Y\u030a", "j\u030c J\u030c.", "Word WORD word."):
        assert encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids

"""Round trips through packing and archives, and embeddings against all pairs."""

from __future__ import annotations

import io
import os
import zipfile

import numpy as np
import pyarrow as pa
import pytest

from tabulon.llm import archives, embeddings, packing
from tabulon.llm.queries import tokenizer_path
from tabulon.llm.tokens import WordIds


def test_packed_pieces_give_back_every_document(spark):
    tokenizers = pytest.importorskip("tokenizers")
    texts = [None, "", "Élan vital, ok?!", "a b. c", "Word! <|endoftext|> naïve ... x1y2 " * 900, *["same text here"] * 50]
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, place string")
    got = packing.pack(docs, tokenizer_path(), 512).toPandas()
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path())
    tokenizer.encode_special_tokens = True
    for i, text in enumerate(texts):
        pieces = got[got.doc_id == i].sort_values("start")
        ids = np.frombuffer(b"".join(pieces.token_ids), dtype="<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
    for _, pieces in got.sort_values("offset").groupby("sequence_id"):
        used = pieces.length.sum()
        assert pieces.offset.tolist() == [0, *np.cumsum(pieces.length)[:-1]]
        assert used == 512 or used & (used - 1) == 0
    assert packing.pack(docs.limit(0), tokenizer_path()).count() == 0


def test_few_words_are_held_and_frequent_ones_stay():
    pytest.importorskip("tokenizers")
    with open(tokenizer_path(), encoding="utf-8") as file:
        words = WordIds(file.read())
    encoded, encode = [], words._encoded
    words._encoded = lambda piece: encoded.append(piece) or encode(piece)
    for i in range(250_000):
        words.ids(f"w{i} x1y2" if i % 1000 == 0 else f"w{i}")
    assert len(words) + len(words.older) <= 200_000
    assert encoded.count("x1y2") == 1 and words.ids("x1y2") == np.array(encode("x1y2"), dtype="<u4").tobytes()


def test_hilbert_keys_visit_every_cell_by_single_steps():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = packing.hilbert_keys(cells, bits=3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_pages_come_back_from_their_archives(spark, scratch):
    rows = [(4, "http://a/1 2", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None), (5, "u\r\nX: y", ""), (6, "u", "x" * 3_000_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    written = archives.write_page_archives(pages, os.path.join(scratch, "new"))
    got = {r.page_id: r for r in archives.read_page_archives(written).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        2: ("response", None), 3: ("response", None), 4: ("revisit", 2), 5: ("revisit", 3), 6: ("response", None)
    }
    assert [got[i].payload_bytes for i in range(2, 7)] == [9, 0, 9, 0, 3_000_000]
    assert bytes(got[2].payload).decode() == "<p>é</p>" and got[4].payload_digest == got[2].payload_digest
    assert all(r.intact for r in got.values()) and len(got) == 5
    assert archives.read_page_archives(archives.write_page_archives(pages.limit(0), scratch)).count() == 0
    all_apart = archives.read_page_archives(archives.write_page_archives(pages, scratch, min_bytes=100))
    assert {r.record_type for r in all_apart.collect()} == {"response"}


def test_zip64_directory():
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as archive:
        for i in range(66_000):
            archive.writestr(f"m{i}", str(i))
    members = archives.zip_members(pa.PythonFile(data, "r"))
    _, offset, length = members["m65999"]
    assert len(members) == 66_000 and data.getvalue()[offset : offset + length] == b"65999"


def test_embedding_links_equal_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(6)
    centres = rng.standard_normal((12, 16))
    vectors = np.vstack([centres.repeat(12, axis=0) + 0.12 * rng.standard_normal((144, 16)), np.tile(centres[:1], (60, 1))]).astype("f4")
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900 + i, v) for i, v in enumerate(odd)] + [(None, vectors[0].tolist())]
    got = embeddings.embedding_groups(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), recall=0.999999).toPandas()
    unit = vectors / np.linalg.norm(vectors.astype("f8"), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    component = np.arange(len(vectors))
    for _ in range(20):
        component = np.where(near, component[None], 10**6).min(axis=1)
    known = got[got.vec_id < 900].sort_values("vec_id")
    assert known.n_links.tolist() == (near.sum(axis=1) - 1).tolist()
    assert known.component_id.tolist() == component.tolist()
    rest = got[~(got.vec_id < 900)]
    assert len(rest) == 6 and not rest.n_links.any() and rest.kept.all()


def test_identical_vectors_link_without_being_compared(spark):
    # Copies in two scales, one vector without a partner, and the same id twice.
    rows = [(i, [1.0, 2.0] if i % 2 else [3.0, 6.0]) for i in range(3000)] + [(5000, [-1.0, 0.0]), (7, [1.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {tuple(r)[1:] for r in embeddings.embedding_groups(table).where("vec_id > 0").collect()}
    assert got == {(3000, 0, False), (0, 5000, True)}
    assert embeddings.embedding_groups(table.limit(0)).count() == 0

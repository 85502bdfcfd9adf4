"""Alignments against the tokenizer libraries and a plain search for overlapping tokens."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from nestlake.llm import token_alignment
from nestlake.sources.tables import read_table

# Made up for the tests: missing, empty, blank, very long, repeated and non-Latin texts, and one that the pieces change.
ODD = [
    None, "", " ", "a", "it's unbelievable", "aaaa aaa aaaaaaa", "x" * 2500, "漢字 🎉 é ß Ж½\x00\x07", "a▁b", "<|endoftext|></s>",
    *["same text twice, mostly harmless"] * 2, "tab\tand\r\nlines\n\n\n  next", "mostly harmless text " * 3000, "12345 67 8,9",
]


def plain(texts):
    """``(n_a, n_b, n_groups, n_links, n_best, count_sum, digest)`` for each text."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    whole = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(i): i for i in whole} | {chr(256 + k): i for k, i in enumerate(i for i in range(256) if i not in whole)}

    def spans(ids, bytes_of):
        out, at = [], 0
        for i in ids:
            out.append((i, at, at := at + len(bytes_of(i))))
        return out

    def a_bytes(i):
        return bytes(byte_of[c] for c in first.id_to_token(i))

    def b_bytes(i):
        piece = second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()

    rows = []
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        data = (" " + (text or "")).encode()
        if not text or b"".join(map(a_bytes, a)) != data or b"".join(map(b_bytes, b)) != data:
            rows.append(([], [], [], ""))
            continue
        a, b = spans(a, a_bytes), spans(b, b_bytes)
        cuts = sorted({x[2] for x in a} & {x[2] for x in b})
        groups, i, j, links, low = [], 0, 0, [], 0
        for cut in cuts:
            one = [x for x in a[i : i + cut - low] if x[2] <= cut]
            other = [x for x in b[j : j + cut - low] if x[2] <= cut]
            i, j, low = i + len(one), j + len(other), cut
            links += [(x[0], y[0]) for x in one for y in other if x[1] < y[2] and y[1] < x[2]]
            groups.append("|".join(",".join(str(x[0]) for x in side) for side in (one, other)))
        rows.append((a, b, links, ";".join(groups)))
    held = Counter(pair for r in rows for pair in set(r[2]))
    best = defaultdict(int)
    for (a, _), n in held.items():
        best[a] = max(best[a], n)
    return [
        (
            len(a), len(b), groups.count(";") + bool(groups), len(links), sum(held[p] == best[p[0]] for p in links),
            sum(held[p] for p in links), hashlib.sha256(groups.encode()).hexdigest() if groups else "",
        )
        for a, b, links, groups in rows
    ]


@pytest.mark.parametrize("frequent", [0, 40, 1 << 19])
def test_alignment_of_odd_texts(spark, frequent, tmp_path):
    both = token_alignment.load_vocabularies()
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(ODD)], "row long, text string, groups string, n_a int")
    token_alignment.align_texts(docs, both).write.parquet(str(tmp_path / "aligned"))
    aligned = spark.read.parquet(str(tmp_path / "aligned"))
    weights = {r.row: r for r in token_alignment.weigh_links(aligned, both, "row", frequent).collect()}
    rows = aligned.orderBy("row").collect()
    found = [
        (r.n_a, r.n_b, r.n_groups, r.n_links, weights[r.row].n_best, weights[r.row].count_sum, hashlib.sha256(r.groups.encode()).hexdigest() if r.groups else "")
        for r in rows
    ]
    assert found == plain(ODD)
    assert [r.text for r in rows] == ODD
    nothing = token_alignment.align_texts(docs.limit(0), both)
    assert token_alignment.weigh_links(nothing, both, "row", frequent).count() == 0


def test_alignment_of_documents(spark, sf0001):
    docs = read_table(spark, sf0001, "documents").select("doc_id", "text").orderBy("doc_id").collect()
    rows = token_alignment.document_alignment(spark, sf0001).orderBy("doc_id").collect()
    assert [r.doc_id for r in rows] == [r.doc_id for r in docs]
    found = [(r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in rows]
    assert found == plain([r.text for r in docs])

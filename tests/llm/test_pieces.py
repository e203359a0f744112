"""Encoding to pieces against the sentencepiece library, on random texts and character maps."""

from __future__ import annotations

import hashlib
import random

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as proto

from tessera.llm import pieces

PARTS = [" ", "  ", "a", "e", "th", "The", "▁", "①", "é", "é", "\n", "\t", "ﬁ", "Ａ", "　", "\0", "中", "🎉",
         "👩‍💻", "<s>", "</s>", "<0x0A>", "̀", "..."]


def texts(n: int, seed: int = 1) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices(PARTS, k=pick.randint(0, 14))) for _ in range(n)]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=pieces.default_model())


def test_ids_and_spans_are_those_of_the_library(library):
    own = pieces.PieceEncoder(pieces.default_model())
    for text in [*texts(5000), "x" * 5000, "long words " * 5000]:
        found = [(p.id, p.begin, p.end) for p in library.encode(text, return_type="proto").pieces]
        assert list(zip(*(a.tolist() for a in own.encode(text)))) == found, text[:80]


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf"])
@pytest.mark.parametrize("prefix", [False, True])
@pytest.mark.parametrize("trim", [False, True])
def test_character_maps_record_where_characters_come_from(rule, prefix, trim):
    model = proto.ModelProto.FromString(SentencePieceNormalizer(rule_name=rule).serialized_model_proto())
    model.normalizer_spec.add_dummy_prefix, model.normalizer_spec.remove_extra_whitespaces = prefix, trim
    library = SentencePieceNormalizer(model_proto=model.SerializeToString())
    own = pieces.PieceEncoder(pieces.default_model())
    own.map, own.prefix, own.trim = pieces.CharacterMap(model.normalizer_spec.precompiled_charsmap), prefix, trim
    for text in texts(2000, 2):
        want, places = library.normalize(text, with_offsets=True)
        found, starts = own.normalise(text)
        assert found == want
        if found:
            assert [len(text.encode()[:at].decode()) for at in starts] == places


def test_documents_come_back_from_their_ids(spark, docs, library):
    rows = [(1, None, "a"), (2, "", "a"), (None, " one\n two ", "b"), (4, "é" * 70_000, "b"), (4, "é" * 70_000, "b"),
            *[(i, t, "c") for i, t in enumerate(texts(200, 3), 10)]]
    encoded = pieces.encode_texts(docs(*rows), pieces.default_model())
    back = pieces.decode_ids(encoded.withColumnRenamed("doc_id", "decoded_by"), pieces.default_model())
    want = [(i or 0, library.encode(t or "", add_bos=True, add_eos=True)) for i, t, _ in rows]
    assert sorted((r.decoded_by or 0, r.ids, r.decoded) for r in back.collect()) == sorted(
        (i, ids, library.decode(ids)) for i, ids in want)
    digest = {r.doc_id: r for r in pieces.round_trip_digest(docs(*rows), pieces.default_model()).collect()}
    assert digest[1].n_tokens == digest[2].n_tokens == 2
    assert digest[4].decoded_sha256 == hashlib.sha256(("é" * 70_000).encode()).hexdigest()
    assert digest[4].covered_bytes == 140_000
    assert pieces.encode_texts(docs(*rows).limit(0), pieces.default_model()).count() == 0

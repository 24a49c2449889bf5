"""Sentence pieces against the sentencepiece library: ids, byte spans, normalisation and decoding."""

import random
from hashlib import sha256

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as model_format

from staysort.llm.queries import encoded_documents, vocabulary
from staysort.llm.sentence_pieces import Normalizer, decode_pieces, encode_pieces, sentence_pieces

PARTS = [
    " ", "  ", "▁", "a", "b", "the", "ing", "\n", "\t", "é", "ß", "日", "本", "🙂", "‍", "\x00", "�", "<s>", "</s>",
    "<0x41>", "<unk>", "ﬁ", "ｶ", "ﾞ", "é", "　", "\xa0", "1", "23", ".", "Hello", ",”", "ŋ", "क्षि",
]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))


def random_texts(n, seed=3):
    rng = random.Random(seed)
    return ["".join(rng.choices(PARTS, k=rng.randrange(25))) for _ in range(n)]


def test_ids_spans_and_decoding_equal_the_library(library):
    own, rng = sentence_pieces(vocabulary("piece_bpe_32k.model")), random.Random(5)
    long_texts = ["a" * 5000, "word " * 3000, "日本" * 900, " " * 700, "x".join(PARTS) * 30]
    for text in random_texts(5000) + long_texts:
        ids, bounds = own.encode(text.encode())
        pieces = library.encode(text, return_type="proto").pieces
        assert ids.tolist() == [p.id for p in pieces] + [2]
        assert list(zip(bounds[:-2], bounds[1:-1])) == [(p.begin, p.end) for p in pieces]
        assert own.decode(ids.tolist()) == library.decode(ids.tolist())
    for _ in range(3000):
        ids = [rng.choice([rng.randrange(32000), rng.randrange(262)]) for _ in range(rng.randrange(9))]
        assert own.decode(ids) == library.decode(ids)


@pytest.mark.parametrize("rule", ["identity", "nfkc", "nmt_nfkc_cf"])
@pytest.mark.parametrize("extra", [True, False])
def test_character_maps_equal_the_library(rule, extra):
    library = sentencepiece.SentencePieceNormalizer(
        rule_name=rule, add_dummy_prefix=True, escape_whitespaces=True, remove_extra_whitespaces=extra
    )
    spec = model_format.NormalizerSpec()
    spec.ParseFromString(library.serialized_normalizer_spec())
    own, rng = Normalizer(spec), random.Random(6)
    for text in random_texts(2000, 7):
        text += chr(rng.randrange(0x20, 0x3000)) + chr(rng.randrange(0xF900, 0xFFFF))
        normal, origin = own(text.encode())
        expected, places = library.normalize(text, with_offsets=True)
        assert normal == expected
        starts = [len(normal[:i].encode()) for i in range(len(normal) + 1)]
        assert [len(text.encode()[: origin[at]].decode()) for at in starts] == list(places)


def test_other_models_are_refused(tmp_path):
    model = model_format.ModelProto()
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    (tmp_path / "unigram.model").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError, match="byte-pair"):
        sentence_pieces(str(tmp_path / "unigram.model"))


def test_columns(spark):
    rows = [(1, None, "mine"), (2, "", "mine"), (3, "a é", "mine"), (3, "a é", "mine")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    path = vocabulary("piece_bpe_32k.model")
    found = encode_pieces(docs, path)
    assert found.columns == ["doc_id", "text", "ids", "bounds"]
    found = found.withColumn("back", decode_pieces(found["ids"], path))
    assert [(r["ids"], r["bounds"], r["back"]) for r in found.orderBy("doc_id").collect()] == [
        ([2], [0, 0], ""), ([2], [0, 0], ""), ([264, 1233, 2], [0, 1, 4, 4], "a é"), ([264, 1233, 2], [0, 1, 4, 4], "a é"),
    ]
    assert encode_pieces(docs.limit(0), path).count() == 0


def test_registered_query(spark, tmp_path, library):
    texts = [None, "", *random_texts(60, 8), "same", "same"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' as n_tokens").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = {r["doc_id"]: r[1:] for r in encoded_documents(spark, str(tmp_path)).collect()}
    for i, text in enumerate(texts):
        ids = [*library.encode(text or ""), 2]
        written, decoded = " ".join(map(str, ids)), library.decode(ids)
        assert rows[i] == (len(ids), sha256(written.encode()).hexdigest(), sha256(decoded.encode()).hexdigest())

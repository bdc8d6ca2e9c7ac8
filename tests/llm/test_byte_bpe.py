import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from starloom.llm.byte_bpe import ByteBpe, encode_texts, token_digests_query, vocabulary_path
from starloom.llm.text_arrays import text_chunks

# Texts made up for the test: endings, blanks, other scripts, marks and special tokens.
ODD = [
    "", " ", "  ", "\n\n a", "it's 'tis we'll they'RE 'sabc ''s !'s 'r", "a  b\t\tc \n", "x  y  z", "日本語 テキスト 123 ٣٤",
    "é café naïve", "aaaaaaaaaaaaaaaaaaaaaaaaa", "a<|endoftext|>b  <|endoftext|> c<|endoftext|><|endoftext|>", "<|endof", "text|>", "🙂🙂 👩‍👩‍👧", "\x00\x1c\x1f\x7f\x85 \x0b",
    "word " * 3000, "q" * 20000, "9" * 300, "don't", "'", "' s", "'l", "'ll", "'ve've", "a'", "'d'",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(vocabulary_path())


def ids_of(bpe, texts):
    out = []
    for _, _, data, offsets in text_chunks(pa.array(texts, pa.string()), 5000):
        flat, begins = bpe.encode(data, offsets)
        out += [flat[a:b].tolist() for a, b in zip(begins[:-1], begins[1:], strict=True)]
    return out


def test_ids_and_text_equal_the_library(library):
    bpe = ByteBpe(open(vocabulary_path(), "rb").read())
    random.seed(5)
    signs = "abcst'lredvm  \t\n\r.,!09é 日<|>ß "
    texts = ODD + ["".join(random.choices(signs, k=random.randrange(40))) for _ in range(3000)]
    ids = ids_of(bpe, texts)
    assert ids == [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert [bpe.decode(np.array(i, int)) for i in ids] == texts
    part = ids[ODD.index("日本語 テキスト 123 ٣٤")][1:-1]
    assert bpe.decode(np.array(part)) == library.decode(part, skip_special_tokens=False)


def test_column_with_nulls_repeats_and_clashing_names(spark, library):
    rows = [(1, "it's so", 7), (1, "it's so", 7), (None, None, None), (3, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, input_ids int")
    out = encode_texts(docs, vocabulary_path(os.environ["TOKENIZER_DIR"]), decoded="decoded").orderBy("doc_id").collect()
    ids = library.encode("it's so", add_special_tokens=False).ids
    assert [tuple(r) for r in out] == [(None, [], ""), (1, ids, "it's so"), (1, ids, "it's so"), (3, [], "")]
    assert encode_texts(docs.limit(0), vocabulary_path()).count() == 0


@pytest.mark.parametrize("tables", ["sf_dir", "odd_dir"])
def test_digests_of_documents_equal_the_library(spark, library, tables, request):
    folder = request.getfixturevalue(tables)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = []
    for r in spark.read.parquet(f"{folder}/documents.parquet").collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        expected.append((r.doc_id, len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids, skip_special_tokens=False))))
    assert sorted(map(tuple, token_digests_query(spark, folder).collect()), key=repr) == sorted(expected, key=repr)

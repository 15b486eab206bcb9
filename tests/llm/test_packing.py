import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from tests.llm.texts import prose
from wardflow.llm.encoding import TOKENIZER_FILE
from wardflow.llm.packing import pack_documents, sum_of_squares

TEXTS = [
    None, "", " \n\t ", "Hello,  World! It's 12.5% of naïve ÉCLAIRS...", "x" * 5_000, prose(3_000, 1), prose(40, 2), prose(40, 2),
    "ALİ! KİŞİ, İ. ΑΣ ΣΑΣ 東京   é <|endoftext|> 😀 tab\tand\vform\fend",
]


def test_pieces_are_the_documents_ids_without_gaps(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, length int")
    found = pack_documents(docs, capacity=256).toPandas()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    for doc_id, text in enumerate(TEXTS):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        pieces = found[found.doc_id == doc_id].sort_values("piece")
        assert pieces["start"].tolist() == list(range(0, len(ids), 256))
        assert pieces["ids_crc32"].tolist() == [zlib.crc32(ids[i : i + 256].tobytes()) for i in range(0, len(ids), 256)]
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]]
        assert sequence["length"].sum() <= 256
    assert found["sequence_id"].nunique() <= -(-found["length"].sum() // 256) + 1


def test_sum_of_squares_uses_the_gap_that_leaves_the_fewest_equal_gaps():
    draw = np.random.default_rng(1)
    for _ in range(20):
        lengths = draw.integers(1, 31, 60)
        sequence, offset = sum_of_squares(lengths, 30)
        gaps: dict[int, int] = {}
        for i in np.argsort(-lengths, kind="stable"):
            squares = lambda g: sum(n * n for n in np.bincount([v for v in g.values() if v > 0] or [0])[1:])
            options = [squares(gaps | {s: g - lengths[i]}) for s, g in gaps.items() if g >= lengths[i]]
            options.append(squares(gaps | {-1: 30 - lengths[i]}))
            gaps[sequence[i]] = gaps.get(sequence[i], 30) - lengths[i]
            assert squares(gaps) == min(options) and 30 - offset[i] - lengths[i] == gaps[sequence[i]]


def test_no_documents(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0

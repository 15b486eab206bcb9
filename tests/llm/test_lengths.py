import numpy as np

from wardflow.llm.lengths import at_limit, length_histogram, length_quantile, with_suffix_sums


def test_every_limit_matches_brute_force(spark):
    texts = [None, "", "one", "one two", "one two", "a b c d e f g", "word " * 300]
    docs = spark.createDataFrame([(t, 0) for t in texts], "text string, n_tokens int")
    sums = with_suffix_sums(length_histogram(docs)).orderBy("n_tokens")
    lengths = np.array([0, 0, 1, 2, 2, 7, 300])
    rows = sums.collect()
    assert [(r.n_tokens, r.documents) for r in rows] == [(0, 2), (1, 1), (2, 2), (7, 1), (300, 1)]
    for r in rows:
        assert r.tokens_kept == np.minimum(lengths, r.n_tokens).sum()
        assert (r.documents_longer, r.tokens_longer) == ((lengths > r.n_tokens).sum(), lengths[lengths > r.n_tokens].sum())
    for limit in (0, 5, 8, 1000):
        assert tuple(at_limit(sums, limit).first()) == ((lengths > limit).sum(), np.minimum(lengths, limit).sum())
    assert [length_quantile(sums, q) for q in (0, 0.5, 1)] == [0, 2, 300]


def test_no_documents(spark):
    sums = with_suffix_sums(length_histogram(spark.createDataFrame([], "text string")))
    assert sums.count() == 0 and length_quantile(sums, 0.5) is None

import os

from tokenizers import Tokenizer

from encore.llm import token_counts


def test_counts_equal_the_tokenizer(docs, no_docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    expected = sorted((i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids))
                      for i, t in texts.items())
    # A tiny table of frequent pre-tokens sends most of them through the join.
    for frequent in (token_counts.FREQUENT, 4):
        assert sorted(map(tuple, token_counts.token_counts(docs, path, frequent=frequent).collect())) == expected
    repeated = token_counts.token_counts(docs.unionAll(docs), path).collect()
    assert sorted(map(tuple, repeated)) == sorted(expected * 2)
    assert token_counts.token_counts(no_docs, path).count() == 0

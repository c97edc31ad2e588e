"""Token alignment, text rules and whitening against brute force.  All texts and vectors are made up for the tests."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest

from wardline.llm import text_rules, token_links, whitening

TEXTS = [
    None, "", " ", "one", "The cat sat on the mat. The cat sat on a hat.", "naïve café — 東京 🙂🙂", "<s> <|endoftext|> </s>", "a▁b",
    "x" * 300 + " " + "=" * 77 + "0123456789" * 9, "Ça va?\r\n\tÇa va?\r\n", "a b a b a b a b\n\n- a\n- a\n- a...",
] + ["plain words of a plain text that goes on and on " * 8] * 3


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "clash", None) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_words string, row string")


def expected_links():
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    groups = {}
    for doc, text in enumerate(TEXTS):
        if not text or "▁" in text:  # the piece model can't tell this mark from a blank
            continue
        # the first side's ends from its characters' offsets would miss split characters, so decode byte by byte
        ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        ends_a = np.cumsum([len(a.id_to_token(i)) for i in ids_a]).tolist()
        ends_b = np.cumsum([1 if b.is_byte(i) else len(b.id_to_piece(i).replace("▁", " ").encode()) for i in ids_b]).tolist()
        assert ends_a[-1] == ends_b[-1] == len((" " + text).encode())
        start, groups[doc] = 0, []
        for end in sorted(set(ends_a) & set(ends_b)):
            groups[doc].append(tuple([i for i, e in zip(ids, ends) if start < e <= end] for ids, ends in ((ids_a, ends_a), (ids_b, ends_b))))
            start = end
    links = {doc: [(x, y) for left, right in found for x in left for y in right] for doc, found in groups.items()}
    count = Counter(pair for found in links.values() for pair in set(found))
    best: dict[int, int] = {}
    for (x, _), n in count.items():
        best[x] = max(best.get(x, 0), n)
    rows = []
    for doc in range(len(TEXTS)):
        g, found = groups.get(doc, []), links.get(doc, [])
        label = ";".join("|".join(",".join(map(str, side)) for side in pair) for pair in g)
        rows.append((
            doc, sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), len(found), sum(count[p] == best[p[0]] for p in found),
            sum(count[p] for p in found), hashlib.sha256(label.encode()).hexdigest() if g else "",
        ))
    return rows


@pytest.mark.parametrize("frequent", [0, 40, 1 << 20])
def test_token_links_match_brute_force(docs, frequent):
    folder = os.environ["TOKENIZER_DIR"]
    aligned = token_links.align_tokens(docs, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    got = token_links.rate_links(aligned, frequent)
    assert sorted(map(tuple, got.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256").collect())) == expected_links()
    assert token_links.rate_links(aligned.limit(0), frequent).count() == 0


def test_text_rules_match_brute_force(docs):
    got = {r.doc_id: r for r in text_rules.judge_texts(docs).collect()}
    assert len(got) == len(TEXTS) and text_rules.judge_texts(docs.limit(0)).count() == 0
    for doc, text in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        inside = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = got[doc]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(inside))
        assert (r.n_symbols, r.n_dup_lines) == (sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)))
        assert r.base_failed == (len(words) < 50 or 100 * len(inside) > 50 * len(words))


PLAIN = [f"the thing{i} of place{i * 7}" for i in range(40)]


@pytest.mark.parametrize("text,broken", [
    (" ".join(PLAIN), []),
    (" ".join(PLAIN).replace(" ", "## "), ["symbols_per_word", "stop_words_per_word"]),
    (" ".join(PLAIN).replace(" ", "!! "), ["shouts_per_word", "stop_words_per_word"]),
    ("\n".join(f"- {line}..." for line in PLAIN), ["bullet_lines_per_line", "cut_lines_per_line"]),
    ("\n".join(PLAIN[:20] + ["of the"] * 30), ["dup_lines_per_line"]),
    (" ".join(line + "x" * 60 for line in PLAIN), ["chars_per_word"]),
])
def test_each_limit_is_kept_or_named(spark, text, broken):
    row = text_rules.judge_texts(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.broken, row.kept) == (broken, not broken and not row.base_failed)


@pytest.mark.parametrize("count_copies", [True, False])
def test_whitening_matches_plain_numpy(spark, count_copies):
    rng = np.random.default_rng(3)
    x = rng.integers(-40, 40, (60, 5)) * np.array([1, 2, 3, 4, 5]) + 1_000_000
    x = np.concatenate([x, np.repeat(x[:1], 30, axis=0)])  # one vector on a third of the rows
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(x)] + [(900, None, ""), (901, [], ""), (902, [1, 2], ""), (903, [1, None, 2, 3, 4], "")]
    got = whitening.whiten(spark.createDataFrame(rows, "vec_id long, x array<long>, component string"), 3, count_copies).toPandas()
    fit = x if count_copies else np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    want = (x - fit.mean(0)) @ axes[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    table = got.pivot(index="vec_id", columns="component", values="whitened")
    assert table.index.tolist() == list(range(len(x)))
    signs = np.sign((table.to_numpy() * want).sum(0))
    assert table.to_numpy() * signs == pytest.approx(want, abs=1e-9)
    assert got.drop_duplicates("component").sort_values("component")["explained"].tolist() == pytest.approx((values[::-1] / values.sum())[:3].tolist())
    assert got["identity_error"].max() < 1e-9 and set(got["n"]) == {len(fit)}
    exact = ((len(fit) * x - fit.sum(0)) ** 2).sum(1)
    assert got.drop_duplicates("vec_id").sort_values("vec_id")["deviation"].tolist() == exact.tolist()


def test_vectors_without_variance_give_no_rows(spark):
    schema = "vec_id long, x array<long>"
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [5, 6]), (1, [5, 6]), (None, [5, 6])], schema)).count() == 0
    flat = whitening.whiten(spark.createDataFrame([(None, [5, 6]), (2, [7, 6])], schema))
    assert sorted((abs(r.whitened), r.component) for r in flat.collect()) == [(1.0, 1), (1.0, 1)]

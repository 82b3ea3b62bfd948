"""Token alignment, conversation trie and page text against plain versions, with odd rows."""

from __future__ import annotations

import gc
import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from gustline.llm import main_text, prefix_trie, token_alignment
from tests.llm.test_kernels import prose

PAGE = """<!DOCTYPE html><html><head><title>Head</title><style>p{}</style></head><body class="has-sidebar">
<div id="top-menu"><a href="/">Home</a></div><div class="cookie-notice">We store cookies on your disk.</div>
<div class="text"><h2>A &amp; B</h2><p>First  paragraph<br>goes on.<div class="ad">Buy this now</div><ul><li>one<li>two</ul>
<p>See <a href="x">this link</a> for more &eacute;.</div><aside>Aside</aside>
<div id="comments"><p>A reader writes much more than the article itself, and at great length, about something else.</p></div>
<form>Mail <input></form><script>var a = "<p>no</p>";</script><footer>Foot</footer></body></html>"""  # made up for the test


def test_page_text(spark):
    pages = [(1, PAGE, "x"), (1, PAGE, "x"), (2, None, "y"), (3, "", None), (4, "<nav><p>only a menu</p></nav>", "z"),
             (5, f"<article><p>{'long ' * 50000}</p></article>", ""), (None, "plain &lt;text&gt;", "")]
    table = spark.createDataFrame(pages, "page_id bigint, html string, n_chars string")
    got = Counter((r["page_id"], r["text"], r["n_chars"]) for r in main_text.main_text(table).collect())
    article = "A & B\nFirst paragraph goes on.\none\ntwo\nSee this link for more é."
    long = ("long " * 50000).strip()
    assert got == Counter({(1, article, len(article)): 2, (2, "", 0): 1, (3, "", 0): 1, (4, "", 0): 1,
                           (5, long, len(long)): 1, (None, "plain <text>", 12): 1})
    assert main_text.main_text(table.limit(0)).count() == 0


def plain_trie(conversations: dict[int, list[tuple[str, str]]]):
    nodes: dict[tuple, list[int]] = {}
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = set()
    for node, members in nodes.items():
        below = [n for n in nodes if n[:len(node)] == node]
        inner = {n[:-1] for n in nodes if n}
        ends = ",".join(str(c) for c in members if len(conversations[c]) == len(node))
        rows.add((members[0], len(node), nodes[node[:-1]][0] if node else None, len(members),
                  sum(1 for n in nodes if n and n[:-1] == node), sum(n not in inner for n in below),
                  sum((len(nodes[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
                  hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("shallow", [1, 3, 12])
def test_trie_equals_plain_version(spark, monkeypatch, shallow):
    monkeypatch.setattr(prefix_trie, "SHALLOW", shallow)
    rng = random.Random(shallow)
    conversations = {c: [(rng.choice(["user", ""]), rng.choice(["é", "b", ""])) for _ in range(rng.randrange(8))]
                     for c in range(0, 9000, 150)}
    conversations |= {c: [("user", "same")] * 5 for c in range(1, 50)}
    rows = [(c, i if i else None, r or None, t or None, "extra") for c, turns in conversations.items()
            for i, (r, t) in enumerate(turns)] + [(None, 1, "user", "nobody", "")]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    assert {tuple(r) for r in prefix_trie.prefix_trie(turns, ids).collect()} == plain_trie(conversations)
    assert prefix_trie.prefix_trie(turns.limit(0)).count() == 0


def plain_alignment(aligner, text):
    """Ids, shared cuts and links of one text from the tokens' own bytes, or None if a side changes it."""
    if not text:
        return None
    raw = f" {text}".encode()
    a, b = aligner.a.encode(f" {text}", add_special_tokens=False).ids, aligner.b.encode(text)
    spelt = [[aligner.a_bytes[i] for i in a], [aligner.b_bytes[i] for i in b]]
    if any(b"".join(s) != raw for s in spelt):
        return None
    a_ends, b_ends = ([0, *np.cumsum([len(t) for t in s]).tolist()] for s in spelt)
    links = [(x, y) for i, x in enumerate(a) for j, y in enumerate(b)
             if a_ends[i] < b_ends[j + 1] and b_ends[j] < a_ends[i + 1]]
    groups, low = [], 0
    for cut in sorted(set(a_ends) & set(b_ends))[1:]:
        groups.append("|".join(",".join(str(t) for t, end in zip(ids, ends[1:]) if low < end <= cut)
                               for ids, ends in ((a, a_ends), (b, b_ends))))
        low = cut
    return len(a), len(b), groups, links


def test_token_alignment_equals_plain_version(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK_CHARS", 500)
    folder = os.environ["TOKENIZER_DIR"]
    paths = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    texts = [prose(i, 40) for i in range(6)] + [
        None, "", " ", "  two  spaces ", "a▁b", "tab\tx \n\n y ", "日本語🙂🙂 ẃé <|endoftext|> <s>x</s>", "x" * 900, "é", "é",
        "a　b \x1c c", "\x00 z"]
    aligner = token_alignment.Aligner(*paths)
    plain = [plain_alignment(aligner, t) for t in texts]
    held = Counter(pair for p in plain if p for pair in set(p[3]))
    best: Counter = Counter()
    for (a, _), n in held.items():
        best[a] = max(best[a], n)
    want = [(i, 0, 0, 0, 0, 0, 0, "") if p is None else
            (i, p[0], p[1], len(p[2]), len(p[3]), sum(held[x] == best[x[0]] for x in p[3]), sum(held[x] for x in p[3]),
             hashlib.sha256(";".join(p[2]).encode()).hexdigest()) for i, p in enumerate(plain)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, n_a int")
    assert sorted(tuple(r) for r in token_alignment.align_tokens(docs, *paths).collect()) == want
    assert token_alignment.align_tokens(docs.limit(0), *paths).count() == 0


def test_aligner_keeps_few_words_of_large_blocks(monkeypatch):
    monkeypatch.setattr(token_alignment, "KEPT_WORDS", 10)
    folder = os.environ["TOKENIZER_DIR"]
    aligner = token_alignment.Aligner(*(os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")))
    words = [f"word{i}" for i in range(100)]
    first = aligner.words(words)
    assert len(aligner.known) + len(aligner.older) <= 20
    assert aligner.words(words[::-1]) == first[::-1]
    aligner.forget()
    assert not aligner.known and not aligner.older


def test_kept_words_are_no_work_for_the_garbage_collector():
    folder = os.environ["TOKENIZER_DIR"]
    aligner = token_alignment.Aligner(*(os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")))
    kept = aligner.words(["plain", "words", "a\u2581b"])
    gc.collect()
    assert len(kept) == 3 and not any(map(gc.is_tracked, kept))

"""The corpus operators on small made-up rows, odd ones included, against plain versions written here."""

from __future__ import annotations

import math
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from eventide.llm import (chat_format, components, decontamination, near_duplicates, packing, page_text, pseudonyms, quality_rules, token_counts,
                          token_files, toxicity)
from eventide.llm.tokenizing import tokenizer_path

ODD_TEXTS = [None, "", " ", "one", "a  b \n\n c", "Straße – “quoted” 日本", "<|endoftext|> it's 'so'", "word " * 3000, "x" * 5000, "same", "same"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, tokens string, n_words int")


def tokenizer(name: str):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_path(name)), tokenizer_path(name)


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def test_token_files_give_back_every_id(spark, docs, tmp_path):
    own, path = tokenizer("word_bpe_49k.json")
    token_files.write_token_files(docs, str(tmp_path / "ids"), path, end_id=2)
    start = 0
    for text, row in zip(ODD_TEXTS, token_files.read_token_files(spark, str(tmp_path / "ids")).sort("doc_id").collect(), strict=True):
        ids = own.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row.start, row.n_tokens, bytes(row.tokens)) == (start, len(ids), as_bytes(ids))
        start += len(ids)


@pytest.mark.parametrize("ids", [[], [7], [2**32 - 1, 0] * 300, list(range(1000)), [5] * 255 + [70_000]])
def test_packed_blocks_round_trip(ids):
    image = token_files.pack_ids(np.array(ids, np.uint32))
    assert token_files.ids_between(image).tolist() == ids
    assert token_files.ids_between(image, 250, 520).tolist() == ids[250:520]


def test_token_counts(docs):
    own, path = tokenizer("word_bpe_49k.json")
    for text, row in zip(ODD_TEXTS, token_counts.count_tokens(docs, path, limit=2048).sort("doc_id").collect(), strict=True):
        n = len(own.encode(text or "", add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len((text or "").encode()), n, n > 2048)


def test_packing_places_each_id_once(docs):
    own, path = tokenizer("byte_bpe_50k.json")
    rows = packing.pack(docs, path, end_id=0, size=64).sort("doc_id", "start").collect()
    for i, text in enumerate(ODD_TEXTS):
        assert b"".join(bytes(r.tokens) for r in rows if r.doc_id == i) == as_bytes(own.encode(text or "", add_special_tokens=False).ids + [0])
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 64


def test_cuts_cost_least():
    places, penalties, size = [0, 3, 5, 6, 9, 12, 13, 17], [0, 2, 0, 8, 2, 0, 8, 0], 8

    def cost(ends):
        return sum(size - (places[b] - places[a]) + penalties[b] for a, b in zip([0, *ends], ends))

    def ways(j):
        return [[]] if j == 0 else [w + [j] for i in range(j) if places[j] - places[i] <= size for w in ways(i)]

    assert cost(packing.best_cuts(places, penalties, size)) == min(map(cost, ways(len(places) - 1)))


def test_text_statistics(spark):
    texts = [None, "", "a b", "x y\nx y\n\n z#$ ", "p q r s t u v w " * 3, "1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6 7 8"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for text, row in zip(texts, quality_rules.text_statistics(rows).sort("doc_id").collect(), strict=True):
        words = (text or "").split()
        seen = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        repeated = {i + k for i in range(len(words) - 7) if seen[tuple(words[i:i + 8])] > 1 for k in range(8)}
        lines = [x for x in (text or "").split("\n") if x.strip()]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_rules_find_the_planted_fault():
    rows = [{**dict.fromkeys(quality_rules.STATISTICS, 1.0), "symbols_per_word": i % 10 / 10, "good": int(i % 10 < 7)} for i in range(300)]
    rules = quality_rules.learn_rules(rows)
    assert [all(not all(c.holds(r) for c in rule) for rule in rules) for r in rows] == [bool(r["good"]) for r in rows]
    assert quality_rules.learn_rules([]) == []


def test_near_duplicates_match_brute_force(spark):
    base = [f"w{i}" for i in range(120)]
    texts = [" ".join(base), " ".join(base).upper(), " ".join(base[3:]), " ".join(base[:60] + ["new"] + base[61:]), " ".join(base[:90]),
             None, "", "one two", "one two", "one", " ".join(f"v{i}" for i in range(50))]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, node string")
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if w else set())
    root = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(len(texts)):
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = near_duplicates.group_near_duplicates(rows, size=3, percent=85).sort("doc_id").collect()
    assert [(r.n_shingles, r.component_id, r.kept) for r in found] == [(len(s), root[i], root[i] == i) for i, s in enumerate(sets)]
    assert near_duplicates.group_near_duplicates(rows.limit(0)).count() == 0


def test_components_with_more_hubs_than_stay_in_place(spark, monkeypatch):
    monkeypatch.setattr(components, "HUBS", 2)
    rng = random.Random(8)
    pairs = [(hub, hub + rng.randrange(1, 400)) for hub in (0, 1000, 2000, 3000) for _ in range(300)]
    pairs += [(5000 + i, 5001 + i) for i in range(40)] + [(2005, 3005), (2000, 3000), (7, 7)]
    root = {x: x for pair in pairs for x in pair}
    for _ in range(60):
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    found = components.components(spark.createDataFrame(pairs, "a long, b long")).collect()
    linked = {x for a, b in pairs if a != b for x in (a, b)}
    assert len(found) == len(linked) and {r.node: r.root for r in found} == {x: root[x] for x in linked}


def test_benchmark_passages(spark):
    item = "the quick brown fox jumps over the lazy dog near the old river bank on a cold day"
    items = spark.createDataFrame([(5, item), (6, "too short"), (7, None)], "item_id long, text string")
    texts = [f"So. {item.upper()}! And on.", item.replace(" ", "\n"), item[:40], None, "", "nothing of the kind here at all"]
    found = decontamination.find_items(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), items).sort("doc_id").collect()
    assert [r["items"] for r in found] == [[5], [5], [], [], [], []]
    assert [r.kept for r in found] == [not r["items"] for r in found]


def test_benchmark_passages_in_scripts_without_spaces(spark):
    chinese, thai = "一个农民有十七只羊,除了九只以外都死了。他还剩下几只羊?", "ชาวนาคนหนึ่งมีแกะสิบเจ็ดตัวเหลือกี่ตัว"
    items = spark.createDataFrame([(1, chinese), (2, thai), (3, "几只羊?")], "item_id long, text string")
    texts = [f"请看下面的问题:{chinese}请回答", f"โจทย์{thai}ครับ", "他还剩下几只羊?", "今天天气很好,我们去公园散步吧。"]
    found = decontamination.find_items(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), items).sort("doc_id").collect()
    assert [r["items"] for r in found] == [[1, 3], [2], [3], []]


def test_edited_copies_of_repeated_and_templated_items(spark, monkeypatch):
    words = [f"w{i}" for i in range(50)]
    edited = " ".join(words[:25] + ["new"] + words[26:])
    twice = [(1, " ".join(words)), (2, " ".join(words).upper() + "!")]
    template = [(10 + i, " ".join([f"v{k}" for k in range(49)] + [f"end{i}"])) for i in range(12)]
    items = spark.createDataFrame(twice + template, "item_id long, text string")
    texts = [edited, " ".join([f"v{k}" for k in range(49)] + ["other"]), " ".join(words[:25])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for chars in (decontamination.CHARS_PER_PASS, 500):
        monkeypatch.setattr(decontamination, "CHARS_PER_PASS", chars)
        found = [sorted(r["items"]) for r in decontamination.find_items(docs, items).sort("doc_id").collect()]
        assert found == [[1, 2], list(range(10, 22)), []]


def test_shared_wording_weighs_the_same_in_every_pass(spark, monkeypatch):
    # Twelve questions share a long opening; the text has another opening, half of it new, before the same question.
    opening = [f"o{k}" for k in range(16)]
    asked = [[f"q{i}x{k}" for k in range(44)] for i in range(12)]
    items = spark.createDataFrame([(i, " ".join(opening + q)) for i, q in enumerate(asked)], "item_id long, text string")
    docs = spark.createDataFrame([(0, " ".join(opening[:4] + ["p"] + opening[5:9] + ["r"] + opening[10:] + asked[3]))], "doc_id long, text string")
    for chars in (decontamination.CHARS_PER_PASS, 500):
        monkeypatch.setattr(decontamination, "CHARS_PER_PASS", chars)
        assert decontamination.find_items(docs, items).first()["items"] == [3]


def test_fingerprint_index_misses_nothing_within_its_radius():
    words = np.random.default_rng(1).integers(0, 2**63, 400).tolist()
    index = decontamination.ItemIndex([(i, " ".join(map(str, words[i:i + 20]))) for i in range(300)])
    for value in (int(index.prints[0]), int(index.prints[7]) ^ 0b10110111, 0):
        near = [i for i, p in enumerate(index.prints.tolist()) if (p ^ value).bit_count() <= decontamination.RADIUS]
        assert index.within_radius(value).tolist() == near


def test_rewritten_stretches_of_long_items_stay_within_reach():
    rng = np.random.default_rng(5)
    for size in (50, 100, 150, 300, 600):
        items = [[f"w{w}" for w in rng.integers(0, 5000, size)] for _ in range(100)]
        index = decontamination.ItemIndex([(i, " ".join(words)) for i, words in enumerate(items)])
        found = 0
        for i, words in enumerate(items):
            lost = (size - 4) // 9 - 4  # a ninth of the shingles changes: similarity 0.8
            at = int(rng.integers(1, size - lost))
            copy = words[:at] + [f"n{k}" for k in range(lost)] + words[at + lost:]
            around = [[f"x{w}" for w in rng.integers(0, 5000, 40)] for _ in range(2)]
            found += index.items_in(" ".join(around[0] + copy + around[1])) == [i]
        assert found >= 95, (size, found)


def test_found_items_equal_a_search_of_all_windows():
    rng = np.random.default_rng(6)
    items = [[f"w{w}" for w in rng.integers(0, 9, int(rng.integers(1, 90)))] for _ in range(40)]
    index = decontamination.ItemIndex([(i, " ".join(words)) for i, words in enumerate(items)])

    def runs(words, n=5):
        return Counter(tuple(words[k:k + n]) for k in range(max(1, len(words) - n + 1)))

    for _ in range(60):
        words = [f"w{w}" for w in rng.integers(0, 9, 30)]
        for i in rng.choice(40, 2):
            copy = list(items[i])
            copy[int(rng.integers(0, len(copy)))] = "w3"
            words += copy
        expected = []
        for i, item in enumerate(items):
            own = runs(item)
            windows = (runs(words[k:k + len(item)]) for k in range(len(words) - len(item) + 1))
            if any(sum((own & w).values()) >= 0.8 * sum((own | w).values()) for w in windows):
                expected.append(i)
        assert index.items_in(" ".join(words)) == expected


def luhn(number: str) -> bool:
    digits = [int(c) for c in reversed(number) if c.isdigit()]
    return sum(v if i % 2 == 0 else sum(divmod(2 * v, 10)) for i, v in enumerate(digits)) % 10 == 0


def test_pseudonyms_keep_format_and_links(spark):
    # Made-up personal data; the card numbers are the public test numbers of card schemes.
    texts = ["4111111111111111 4111111111111112", "pay 4111111111111111 now", "mail jo.34@mail7.example.com", "call +1 (017) 555-7713",
             "at 10.20.30.40 or 300.1.2.3", "on 2024-02-29 not 2024-02-30", None, "", "no data, version 2.0."]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    out = [r.text for r in pseudonyms.pseudonymise(rows, "key").sort("doc_id").collect()]
    card, other = out[0].split()
    assert card != "4111111111111111" and luhn(card) and other == "4111111111111112" and out[1] == f"pay {card} now"
    assert re.fullmatch(r"mail [a-z]{2}\.\d\d@[a-z]{4}\d\.[a-z]{7}\.com", out[2]) and out[2] != texts[2]
    assert re.fullmatch(r"call \+1 \(\d{3}\) \d{3}-\d{4}", out[3]) and out[3] != texts[3]
    assert "300.1.2.3" in out[4] and "10.20.30.40" not in out[4] and out[5].endswith("not 2024-02-30") and "2024-02-29" not in out[5]
    assert out[6:] == texts[6:]


def test_secrets_in_either_case_become_pseudonyms(spark):
    # Made-up keys.
    secrets = ["0123456789abcdef" * 2, "0123456789ABCDEF" * 2, "0123456789ABCDEFabcdef" * 2]
    rows = spark.createDataFrame([(i, f'TOKEN = "{s}"') for i, s in enumerate(secrets)], "doc_id long, text string")
    for secret, row in zip(secrets, pseudonyms.pseudonymise(rows, "key").sort("doc_id").collect(), strict=True):
        form = "".join("[0-9]" if c.isdigit() else "[a-f]" if c.islower() else "[A-F]" for c in secret)
        assert re.fullmatch(f'TOKEN = "{form}"', row.text) and secret not in row.text


def test_severity_on_held_out_texts(spark):
    # Made-up texts in which two invented words stand for insults.
    rng = np.random.default_rng(5)
    texts = [(" ".join(rng.choice(["sun", "rain", "hill", "road", "tree"], 40).tolist() + ["grobnik", "zlumpt"][:i % 3]), i % 3 > 0) for i in range(600)]
    model = toxicity.fit(texts[:400])
    assert model.thresholds == sorted(model.thresholds)
    rows = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts[400:] + [(None, False), ("", False)])], "doc_id long, text string")
    out = toxicity.grade(rows, model).sort("doc_id").collect()
    right = sum(r.kept != toxic for r, (_, toxic) in zip(out, texts[400:]))
    assert right >= 190 and out[-1].kept and out[-2].kept
    assert all(math.isfinite(r.severity) for r in out) and toxicity.fit([]).weights == {}


def test_main_text():
    page = ("<html><script>var t='</p>';</script><nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>One\n two<br>three<p>Four</article>"
            "<div class='sidebar'><p>Not this long text about other things, though it goes on and on</div><footer>End</footer>")
    assert page_text.main_text(page) == "A & B\nOne two three\nFour"
    assert [page_text.main_text(x) for x in (None, "", "<p>", "<", "<p class=\"x")] == ["", "", "", "", ""]


def test_main_text_keeps_formulas_fallbacks_and_what_follows_an_open_element():
    page = "<article><h1>Area</h1><p>It is <math><mi>a</mi><mo>=</mo><mn>7</mn></math> here.<p><object data=x>A plan of it</object><p>{}And more.</article>"
    for tag, rest in (("", "And more."), ("<svg><path d=x>", "And more."), ("<template>", "And more."), ("<object>", "And more."),
                      ("<math>", "And more."), ("<svg>no</svg>", "And more."), ("<script>", "")):
        assert page_text.main_text(page.format(tag)) == f"Area\nIt is a=7 here.\nA plan of it\n{rest}".strip()


def test_best_reply_path_and_escapes(spark):
    tricky = "\\n <|end|>\\ <\\|turn|>\n"  # made up to look like marks
    rows = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "poor", 0.1), (1, 3, 1, "assistant", tricky, 0.9), (1, 4, 3, "user", None, 0.5),
            (2, 1, 9, None, "", None), (3, 1, 2, "user", "circle", 1.0), (3, 2, 1, "user", "circle", 1.0)]
    messages = spark.createDataFrame(rows, "tree long, node long, parent long, role string, text string, score double")
    out = {r.tree: r for r in chat_format.format_threads(messages).collect()}
    assert set(out) == {1, 2} and out[1].leaf == 4
    assert chat_format.read_back(out[1].formatted) == [("user", "q"), ("assistant", tricky), ("user", "")]
    assert [chat_format.unescaped(out[1].formatted[s.start:s.start + s.length]) for s in out[1].loss] == [tricky]
    assert chat_format.read_back(out[2].formatted) == [("", "")]


def test_best_paths_equal_walking_up_from_every_last_reply(spark):
    # Made-up reply trees; two messages answer each other in a circle, one answers a missing message.
    rng = random.Random(3)
    rows = [(99, 1, 2, 1.0), (99, 2, 1, 1.0), (98, 5, 77, 1.0)]
    for tree in range(12):
        for node in range(rng.randint(1, 40)):
            parent = None if not node else node - 1 if rng.random() < 0.8 else rng.randrange(node)
            rows.append((tree, node, parent, float(rng.randint(0, 5))))
    trees: dict = {}
    for tree, node, parent, score in rows:
        trees.setdefault(tree, {})[node] = parent, score
    expected = set()
    for tree, nodes in trees.items():
        paths = []
        for leaf in nodes.keys() - {parent for parent, _ in nodes.values()}:
            path = [leaf]
            while nodes[path[-1]][0] in nodes:
                path.append(nodes[path[-1]][0])
            paths.append((-sum(nodes[n][1] for n in path), leaf, path))
        expected |= {(tree, leaf, node, up) for _, leaf, path in sorted(paths)[:2] for up, node in enumerate(path)}
    found = chat_format.best_paths(spark.createDataFrame(rows, "tree long, node long, parent long, score double"), branches=2)
    assert {(r.tree, r.leaf, r.node, r.up) for r in found.collect()} == expected


def test_pipeline_decides_by_row_when_ids_are_missing_or_repeated(spark, tmp_path):
    # Made-up texts in which two invented words stand for insults.
    rng = np.random.default_rng(5)

    def text(*insults: str) -> str:
        return " ".join(rng.choice(["sun", "rain", "hill", "road", "tree"], 40).tolist() + list(insults))

    labelled = [(i, text(*["grobnik", "zlumpt"][:i % 3])) for i in range(400)]
    item, copy, named = " ".join(f"b{i}" for i in range(30)), text(), text()
    odd = [(None, text("grobnik", "zlumpt")), (1000, text("grobnik", "zlumpt")), (1000, "clean"), (1001, copy), (1001, copy), (None, named), (1003, named),
           (1002, named), (None, item), (1004, item), (1004, "also clean"), (None, None)]
    spark.createDataFrame([(i, int(i % 3 > 0)) for i, _ in labelled], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(7, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame(labelled + odd, "doc_id long, text string")
    docs = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).where("doc_id is null or doc_id >= 1000")
    docs = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    docs = corpus_pipeline.drop_benchmark_passages(spark, docs, str(tmp_path))
    assert Counter((r.doc_id, r.text) for r in docs.collect()) == Counter(
        [(1000, "clean"), (1001, copy), (1002, named), (1004, "also clean"), (None, None)])


def test_page_without_an_article_keeps_all_but_links():
    page = ("<p><a href=/>Home</a> <a href=/n>News of the town and the valley</a> <a href=/s>Sport</a></p><h1>Bread</h1>"
            "<p>Mix the flour with water and yeast, and knead the dough until it is smooth.</p><p>Wait.</p>"
            "<p>Bake the loaf for forty minutes in a hot oven, then let it cool down on a rack.</p>"
            "<p><a href=/1>Rolls and buns</a> <a href=/2>Cakes</a> <a href=/3>Pies with fruit from the garden</a></p><p>Imprint</p>")
    assert [line.split()[0] for line in page_text.main_text(page).split("\n")] == ["Bread", "Mix", "Wait.", "Bake"]


@pytest.mark.parametrize("part", ["<a b ", "<a \"b ", "<!-- ", "<", "<a '>"])
def test_broken_markup_takes_linear_time(part):
    start = time.perf_counter()
    page_text.main_text(part * (1_000_000 // len(part)))
    assert time.perf_counter() - start < 5


def test_documents_without_or_with_very_large_ids(spark, tmp_path):
    _, path = tokenizer("byte_bpe_50k.json")
    ids = [None, None, 2**62 + 1, 2**62, 7, 7]
    docs = spark.createDataFrame([(i, f"text {k}. " * 40) for k, i in enumerate(ids)], "doc_id long, text string")
    pieces = packing.pack(docs.coalesce(1), path, end_id=0, size=64).collect()
    assert {p.doc_id for p in pieces} == set(ids) and sum(p.start == 0 for p in pieces) == len(ids)
    token_files.write_token_files(docs, str(tmp_path / "ids"), path, end_id=0)
    assert [r.doc_id for r in token_files.read_token_files(spark, str(tmp_path / "ids")).sort("start").collect()] == [None, None, 7, 7, 2**62, 2**62 + 1]


def test_pseudonyms_after_stops_and_hyphens_and_of_account_numbers(spark):
    # Made up for the test; the account numbers are published examples with right check digits.
    texts = ["Tel.+49 30 1234 5678", "No.4111111111111111", "call-555-123-4567", "pay DE89 3704 0044 0532 0130 00 now", "to GB82WEST12345698765432.",
             "SSN 123-45-6789"]
    kept = ["DE88 3704 0044 0532 0130 00", "version 1.2.3-4.5.6.7.8", "SSN 000-12-3456", "666-12-3456"]
    rows = spark.createDataFrame(list(enumerate(texts + kept)), "doc_id long, text string")
    out = [r.text for r in pseudonyms.pseudonymise(rows, "key").sort("doc_id").collect()]
    assert all(a != b and re.sub("[0-9]", "0", re.sub("(?<=GB..)[A-Z]{4}", "WEST", b)) == re.sub("[0-9]", "0", a) for a, b in zip(texts, out))
    assert out[len(texts):] == kept
    for account in (out[3][4:-4], out[4][3:-1]):
        plain = account.replace(" ", "")
        assert int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1

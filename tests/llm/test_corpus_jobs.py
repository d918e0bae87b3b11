"""Scans, scores, rules and mixing on small tables, odd rows among them."""

from __future__ import annotations

import hashlib
import random
import re
import string
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from skirmish.llm import decontamination, line_rules, quality, secrets, source_mix, token_files, toxicity, url_filter
from skirmish.llm.boosted_trees import BoostedTrees

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, words string, row string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def table(spark, texts: list[str | None], sources: str = "abc"):
    rows = [(k, t, "en", sources[k % len(sources)] if k % 7 else None, len(t or ""), "clash", None) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(11)
    words = ["the", "of", "Élan", "naïve", "#tag", "a|b", "<x>", "12", "ß", *("".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(200))]
    line = lambda n: " ".join(rng.choices(words, k=n))
    made = ["\n".join(rng.choice((line(9), "a shared line of text", " ", "")) for _ in range(rng.randrange(1, 40))) for _ in range(80)]
    return [None, "", " \t\n ", "x", "a b c a b c a b c", "word " * 500, "x" * 70000, line(20000), *made, *made[:5]]


def test_token_files_round_trip(spark, texts, tmp_path):
    import os

    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*texts, "tabs\tand other blanks <|endoftext|> it's 2024 ΣΟΦΟΣ é"]
    token_files.write_token_files(table(spark, texts).repartition(3), str(tmp_path / "out"), path, shard_tokens=5000)
    found = {r.doc_id: r for r in token_files.read_token_files(spark, str(tmp_path / "out")).collect()}
    start, plain = 0, Tokenizer.from_file(path)
    for k, text in enumerate(texts):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        assert (found[k].n_tokens, found[k].ids_crc32) == (len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        assert found[k].start == start
        start += found[k].n_tokens
    files = [p.read_bytes() for p in (tmp_path / "out").glob("part-*")]
    rows = [token_files.open_stream(f) for f in files if len(f) > 8]
    assert len(rows) > 3 and all(pa.types.is_fixed_size_list(r.schema.field("ids").type) for r in rows)
    token_files.write_token_files(table(spark, []), str(tmp_path / "none"), path)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).collect() == []


def test_words_are_encoded_as_in_their_text():
    import os

    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain, rng = Tokenizer.from_file(path), random.Random(6)
    letters = "aAbéÉßÿ×÷'sStTreVmlLd09.,;-_|<>~ \n\t\u00a0\u0301ΣςİıǅKﬁ中😀\u200b\x00\x7f"
    encoder = token_files.WordEncoder(path, most_letters=3000)  # forgets words now and then
    for _ in range(3000):
        text = "".join(rng.choices(letters, k=rng.randrange(40))) + rng.choice(("", "", "<|endoftext|>", "we'll've"))
        assert encoder.encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_remembered_words_take_little_memory():
    import os
    import sys

    words = token_files.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).words
    words.encode = lambda word: b"1234"
    entry = sys.getsizeof("w0000000") + sys.getsizeof(b"1234")
    for k in range(1_000_000):
        words[f"w{k:07}"]
        assert k % 50_000 or sys.getsizeof(words) + len(words) * entry < 64e6


def test_secrets(spark):
    # All credentials below are made up for this test.
    key = "q9Zr7LmX2vTb8KwN4sHd6PfJ1cYg3RtE"
    rows = ['é API_KEY : "abcd1234", token=short', "AKIA" + "A1" * 8, "f" * 40, f"authorization bearer {key}",
            "private key repository_implementation_configuration", None, "", "secret=secret=abcdefgh"]
    found = secrets.find_secrets(table(spark, rows)).orderBy("doc_id").collect()
    assert [r.spans for r in found] == ["assign:2:21", "access:0:20", "hex:0:40", f"novel:21:{21 + len(key)}", "", "", "", "assign:0:22"]
    assert found[5].base_sha256 == hashlib.sha256(b"").hexdigest() == found[3].base_sha256


def test_secrets_behind_names_in_camel_case():
    key = "q9Zr7LmX2vTb8KwN4sHd6PfJ1cYg3RtE"  # made up for this test
    for name in ("secretAccessKey", "accessKey", "privateKey", "APIKeyValue", "SECRET_KEY_ID"):
        text = f'{name}: "{key}"'
        assert secrets.novel_spans(text, []) == [(len(name) + 3, 3, len(text) - 1)]
    assert not any(secrets.novel_spans(f'{name}: "{key}"', []) for name in ("monkeys", "Keynote", "authorName", "MONKEYS"))


def test_names_behind_sensitive_words_are_no_secrets(spark):
    names = ("VeryLongClassNameForTestingPurposes", "/srv/app/service/config/production", "getUserAccountByIdentifier")
    assert not any(secrets.novel_spans(f"private key: {name}", []) for name in names)
    # Invented words become known once the corpus has them; a random string made up for this test doesn't.
    name, key = "zorbelGrumpikWendolVaskirPlomtek", "q9Zr7LmX2vTb8KwN4sHd6PfJ1cYg3RtE"
    prose = ["a zorbel and a grumpik", "Grumpik wendol vaskir", "the vaskir of plomtek", "zorbel wendol plomtek"]
    rows = [f"private key: {name}", f"private key: {key}", None, ""]
    spans = lambda texts: [r.spans for r in secrets.find_secrets(table(spark, texts)).orderBy("doc_id").limit(2).collect()]
    assert spans(rows) == [f"novel:13:{13 + len(name)}", f"novel:13:{13 + len(key)}"]
    assert spans([*rows, *prose]) == ["", f"novel:13:{13 + len(key)}"]
    assert secrets.find_secrets(table(spark, [])).collect() == []


def plain_spans(text: str) -> str:
    """Secrets of known form, searched from every position in turn."""
    found = []
    for kind, name in enumerate(("assign", "access", "hex")):
        at = 0
        while at < len(text):
            if name == "assign":
                m = re.match(r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)""", text[at:])
                enough = m and len(m["value"]) >= 8
            else:
                m = re.match(r"AKIA[A-Z0-9]+" if name == "access" else "[0-9a-f]+", text[at:])
                enough = m and len(m[0]) >= (16 if name == "access" else 32)
            if enough:
                found.append((at, kind, f"{name}:{at}:{at + m.end()}"))
            at += m.end() if m else 1
    return ",".join(shown for *_, shown in sorted(found))


def test_known_secrets_equal_a_plain_search(spark):
    rng = random.Random(8)  # all strings are made up for this test
    parts = ["token", "Secret", "api_key", "APIKEY", "password", "=", ":", " ", '"', "'", "AKIA", "A1B2C3D4", "0a1b2c3d" * 3, "9f", "é", "\n", "x.y-z", "ſecret"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 30))) for _ in range(400)]
    for r in secrets.find_secrets(table(spark, [*texts, "x " * 40000 + texts[0]])).collect():
        text = texts[r.doc_id] if r.doc_id < len(texts) else "x " * 40000 + texts[0]
        assert r.base_sha256 == hashlib.sha256(plain_spans(text).encode()).hexdigest(), text


def test_line_rules_equal_plain_counts(spark, texts):
    found = line_rules.apply_line_rules(table(spark, texts), most_documents=5).collect()
    assert len(found) == len(texts)
    for r in found:
        text = texts[r.doc_id] or ""
        words = WORD.findall(text)
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        counts = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r.base_failed and r.kept)
    assert any(r.shared_chars for r in found)
    assert line_rules.apply_line_rules(table(spark, [])).collect() == []


def test_documents_of_shared_lines_are_rejected(spark):
    shared = "\n".join(" ".join(f"s{k}x{j}" for j in range(12)) for k in range(10))
    own = lambda n: "\n".join(" ".join(f"o{n}{chr(97 + k)}{chr(97 + j)}q" for j in range(12)) for k in range(10))
    docs = table(spark, [f"{shared}\nunique {chr(97 + k)} end" for k in range(9)] + ["\n".join(map(own, "abcdefg"))], "a")
    verdicts = {r.doc_id: r.kept for r in line_rules.apply_line_rules(docs, most_documents=5).collect()}
    assert verdicts == {k: k in (0, 7, 9) for k in range(10)}  # 0 and 7 have no source and are too few


def test_shared_lines_are_removed_from_texts(spark):
    own = [f"first {chr(97 + k)}\n\n  Read MORE 1{k}\nlast {chr(97 + k)}\nread more 7" for k in range(6)]
    docs = spark.createDataFrame([(k, t, "a") for k, t in enumerate([*own, own[0], "read more 1", None])] + [(9, own[0], "b")],
                                 "doc_id long, text string, source string")
    found = {r.doc_id: (r.clean_text, r.line_chars, r.shared_chars) for r in line_rules.apply_line_rules(docs, most_documents=5).collect()}
    assert [found[k][0] for k in range(6)] == [f"first {chr(97 + k)}\n\nlast {chr(97 + k)}" for k in range(6)]
    assert found[0] == found[6] == ("first a\n\nlast a", 7 + 14 + 6 + 11, 14 + 11)
    assert (found[7], found[8], found[9][0]) == (("", 11, 11), ("", 0, 0), own[0])


def test_copies_count_as_documents_and_numbers_stay(spark):
    page = "a line that all copies have\n4711\nits last line"
    found = line_rules.apply_line_rules(table(spark, [page] * 20 + ["4711"] * 20, "a"), most_documents=5).collect()
    assert {(r.clean_text, r.n_words > 1) for r in found if r.doc_id % 7} == {("4711", True), ("4711", False)}


def test_mix_is_not_broadcast_and_keeps_other_columns(spark, texts):
    docs = table(spark, texts).withColumnsRenamed({"words": "key", "row": "pieces"})
    plan = source_mix.mix_sources(docs)[1]._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    mixed = source_mix.mixed_documents(docs)
    assert mixed.columns == docs.columns and {r.key for r in mixed.collect()} == {"clash"}


def test_tokens_of_a_mix_have_an_end_where_a_document_ends(spark, tmp_path):
    import os

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    letters = string.ascii_lowercase
    texts = [" \n".join(f"{letters[k % 26]}{letters[k // 26]}{letters[j % 26]}" for j in range(5 + 7 * k)) + " \n" * (k % 2) for k in range(60)]
    mixed = source_mix.mixed_documents(table(spark, texts), block_words=50)
    token_files.write_token_files(mixed, str(tmp_path / "mix"), path, by_id=False)
    written = [ids.tolist() for f in (tmp_path / "mix").glob("part-*") if f.stat().st_size > 8 for _, ids in token_files.documents_of(f.read_bytes())]
    pieces = source_mix.mix_sources(table(spark, texts), block_words=50)[1].collect()
    row_sizes = {d.row: d.size for d in source_mix.mix_sources(table(spark, texts), block_words=50)[0].collect()}
    assert sum(ids[-1] == 1 for ids in written) == sum(p.end == row_sizes[p.row] for p in pieces)
    assert len(written) == len(pieces) and all(1 not in ids[:-1] for ids in written)


def test_mix_reaches_its_targets(spark, texts):
    docs = table(spark, texts)
    mixed, pieces = source_mix.mix_sources(docs, block_words=16)
    pieces = pieces.collect()
    taken = Counter()
    for p in pieces:
        taken[p.row] += p.end - p.begin
    by_source, target = Counter(), {}
    for d in mixed.collect():
        assert d.size == len(WORD.findall(texts[d.doc_id] or "")) and taken[d.row] <= 2 * d.size
        by_source[d.source] += taken[d.row]
        target[d.source] = d.target
    assert all(abs(by_source[s] - target[s]) <= 0.02 * target[s] + 32 for s in target)
    again = source_mix.mix_sources(docs.repartition(5), block_words=16)[1].collect()
    key = lambda rows: sorted((p.shard, p.place, p.key, p.begin, p.end) for p in rows)
    assert key(again) == key(pieces)
    parts = source_mix.mixed_documents(docs, block_words=16)
    assert parts.columns == docs.columns
    parts = parts.collect()
    assert sum(len(WORD.findall(p.text)) for p in parts) == sum(taken.values())
    assert all(p.text in texts[p.doc_id] and p.n_chars == len(p.text) for p in parts)


def test_targets_share_out_what_is_left(spark):
    sizes = {"a": 100, "b": 1000, "c": 300, None: 0}
    totals = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in source_mix.source_targets(totals).collect()}
    # 2100 in all: a stops at 200, c and b share 1900 as 1 to 2, c stops at 600.
    assert found == pytest.approx({"a": 200, "b": 1300, "c": 600, None: 0})


def test_benchmark_items_in_any_order(spark):
    rng = random.Random(2)
    words = lambda n: " ".join("".join(rng.choices(string.ascii_lowercase, k=5)) for _ in range(n))
    item, other = words(40), words(30)
    half = item.split()
    texts = [f"{words(50)} {item.upper()}\n{words(9)}", f"{' '.join(half[20:])} {words(30)} {' '.join(half[:20])}", " ".join(half[:12]) + words(90),
             words(200), None, "", other, " ".join(half[:8] * 20)]
    items = spark.createDataFrame([(1, item), (2, other), (3, None), (4, "too few words")], "item_id long, text string")
    docs = table(spark, texts)
    found = decontamination.benchmark_matches(docs, items).collect()
    assert sorted((r.doc_id, r.item_id, r.coverage) for r in found) == [(0, 1, 1.0), (1, 1, 1.0), (6, 2, 1.0)]
    assert sorted(r.doc_id for r in decontamination.without_benchmark(docs, items).collect()) == [2, 3, 4, 5, 7]
    assert decontamination.benchmark_matches(docs, items.limit(0)).collect() == []
    clean = table(spark, ["nothing here is in any of the items"])
    assert decontamination.without_benchmark(clean, items).count() == 1


def test_url_rules_and_terms(spark):
    urls = ["http://A.Example.org/es/1?x=casino", "https://x.example.org/en/12#a", "http://casino-win.net/a", "http://casinos.net/", None, "no address",
            "http://b.com/fr/porn", "http://free.net/cheap/x", "http://free.net/free", "http://free-bets.net/"]
    pages = spark.createDataFrame([(k, u, "clash") for k, u in enumerate(urls)], "page_id long, url string, host string")
    found = url_filter.judge_urls(pages).orderBy("page_id").collect()
    assert [(r.rule, r.verdict) for r in found] == [
        ("example.org/es/", "block"), ("example.org/en/1", "block"), (None, "block"), (None, "allow"), (None, "allow"), (None, "allow"),
        ("com/fr/", "allow"), (None, "block"), (None, "allow"), (None, "block")]
    assert (found[0].host, found[0].path, found[4].host, found[5].path) == ("a.example.org", "/es/1", "", "")


def test_trees_learn_a_rule():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(3000, 5))
    y = ((x[:, 0] > 0.3) ^ (x[:, 3] < -0.2)).astype(float)
    model = BoostedTrees.fit(x[:2000], y[:2000])
    assert ((model.predict(x[2000:]) > 0.5) == y[2000:]).mean() > 0.97
    assert BoostedTrees.fit(x[:0], y[:0]).predict(x[:2]).tolist() == [0.5, 0.5]


@pytest.mark.parametrize(("job", "name"), [(quality.quality_scores, "quality"), (toxicity.toxicity_scores, "toxic")])
def test_held_out_accuracy(spark, data_dir, job, name):
    labels = {r.doc_id: r[name] for r in spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet").collect()}
    right = defaultdict(list)
    for r in job(spark, f"{data_dir}/sf0.1").collect():
        if r.held_out and labels.get(r.doc_id) is not None:
            right[labels[r.doc_id]].append(r.predicted == labels[r.doc_id])
    assert np.mean(right[0]) > 0.95 and np.mean(right[1]) > 0.85


def test_grammar_weighs_clauses():
    scorer = toxicity.Scorer({"idiot": 3.0})
    plain, negated, quoted = map(scorer.score, ("You idiots!", "You are not an idiot.", "She said he is an idiot."))
    assert plain > 0.9 and negated < plain and quoted < plain
    assert scorer.score(None) == scorer.score("An idiosyncrasy.") == 0
    assert scorer.score("You, I will kill you") > scorer.score("Time will kill.") > 0


def test_threats_count_with_their_target():
    # Made-up sentences.
    score = toxicity.Scorer({}).score
    for threat in ("I will kill you", "I'll kill every one of you!", "Ich werde dich töten.", "Je vais vous tuer", "I will shoot you",
                   "I'm killing you tomorrow", "We will hurt your family", "I will kill them all"):
        assert score(threat) >= toxicity.THRESHOLD
    for harmless in ("They kill weeds", "You kill weeds with salt", "Frost will kill it unless you cover it", "I will not kill you",
                     "They will kill them with kindness", "It may hurt your eyes", "I don't want to hurt you"):
        assert score(harmless) < toxicity.THRESHOLD


def test_threats_and_insults_are_learned(spark):
    # Made-up sentences; each has words of its own, or it would count as a copy.
    rng = random.Random(3)
    word = lambda: "".join(rng.choices(string.ascii_lowercase, k=9))
    kinds = ("we will frobnicate you", "what a grotwurst", "what will frobnicate the garden", "see you there")
    texts = [f"{word()} {word()}. {kinds[k % 4]}. {word()} {word()}" for k in range(120)]
    labels = spark.createDataFrame([(k, int(k % 4 < 2), "clash") for k in range(120)], "doc_id long, toxic int, text string")
    insults, threats = toxicity.learn_stems(table(spark, texts), labels)
    assert set(insults) == {"grotwurst"} and set(threats) == {"frobnicate"}
    again = toxicity.learn_stems(table(spark, texts).repartition(5), labels)
    assert again == (insults, threats)
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(table(spark, [*texts[:4], None, "", texts[0]]), labels.limit(0)).collect()}
    assert set(scores.values()) == {0.0} and len(scores) == 7
    score = toxicity.Scorer(insults, threats).score
    assert score("They frobnicate you") >= toxicity.THRESHOLD > score("They frobnicate it")
    assert toxicity.score_toxicity(table(spark, []), labels).collect() == []

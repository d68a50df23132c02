"""Text operators on small made-up rows, odd ones included, against plain-Python statements."""

import gzip
import os
import random
import re
import struct

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import restated
from stratus.llm import bpe, chat, counts, decontaminate, extract, lines, pii, quality, simhash, warc
from stratus.llm.labelled_pages import labelled_pages

WORDS = "river town old small market light morning people street under water paper long road house wind after day".split()


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


TEXTS = [None, "", " \n\t ", "one", "One two", prose(1, 400), prose(1, 400), prose(1, 400).replace("river", "lake", 1), prose(2, 80) + "\n" + prose(2, 80), "word " * 30_000,
         "Été  naïve ### $$$ <b>&amp;</b>\x0b x\x1cy\xa0z", "A" * 5000, prose(3, 60).upper(), "a b c a b c\na b c\na b c\n\n\n", prose(4, 3000), "漢字 ΑΣ \U0001f600 <|endoftext|> it's 12a"]


@pytest.fixture(scope="module")
def docs(spark):
    """Ids from 0 with a repeated row, and a column whose name an operator uses itself."""
    rows = [*enumerate(TEXTS), (5, TEXTS[5])]
    return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, id string").repartition(3).cache()


def test_near_duplicates(docs):
    prints = {i: restated.fingerprint(t) for i, t in enumerate(TEXTS)}
    roots = restated.components(prints)
    found = simhash.near_duplicates(docs).collect()
    assert sorted((r.id, r.fingerprint % 2**64, r.component_id) for r in found) == sorted((i, prints[i], roots[i]) for i in [*prints, 5])
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(roots.values())


def test_near_links_join_all_fingerprints_within_three_bits(spark):
    rng = random.Random(5)
    prints = [rng.getrandbits(64) for _ in range(60)]
    prints += [p ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 7))) for p in prints for _ in range(5)]
    rows = spark.createDataFrame([(p - 2**64 if p >> 63 else p,) for p in set(prints)], "fingerprint long")
    links = {(r.a % 2**64, r.b % 2**64) for r in simhash.near_links(rows).collect()}
    roots = restated.components({p: p for p in prints})
    assert all(roots[a] == roots[b] for a, b in links)
    joined = {p: p for p in prints}
    for _ in joined:
        before = dict(joined)
        for a, b in links:
            joined[a] = joined[b] = min(joined[a], joined[b])
        if joined == before:
            break
    assert joined == roots


def test_quality_counts_and_cascade(docs):
    judged = quality.judge(docs).collect()
    for r in judged:
        n_words, *_, repeated = expected = restated.quality_counts(TEXTS[r.id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (n_words < 50 or 100 * repeated > 50 * n_words)
    assert sorted(r.doc_id for r in quality.keep_good(docs).collect()) == sorted(r.id for r in judged if r.kept)
    assert quality.keep_good(docs.limit(0)).count() == 0


def test_cheap_rules_that_reject_much_come_first(spark):
    """All short texts fail the word count, which costs least; the repeated-word count costs most."""
    texts = spark.range(400).selectExpr("id as doc_id", "if(id % 2 = 0, 'too short', repeat(concat(id, ' river town '), 3000)) as text")
    order = quality.order_of_yield(texts)
    assert len(order) == 6 and order.index("few_words") < order.index("repeated_words")


def test_encoding_equals_the_tokenizers_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE)
    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    for r in bpe.decode(bpe.encode(docs, path), path).collect():
        ids = library.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids
        assert (bytes(r.ids), r.decoded) == (struct.pack(f"<{len(ids)}I", *ids), library.decode(ids, skip_special_tokens=False))


def test_passages_of_test_items(spark, docs):
    items = {"a": " ".join(TEXTS[5].split()[20:45]), "b": "One, TWO!", "c": None, "d": "...", "e": prose(9, 30)}
    tests = spark.createDataFrame(list(items.items()), "item_id string, text string")
    windows = restated.windows_of(items)
    for r in decontaminate.find_passages(docs, tests).collect():
        assert (r.n_words, sum(s.end - s.start for s in r.spans), set(r["items"])) == restated.overlap(TEXTS[r.id], windows)
    cleaned = decontaminate.remove_passages(docs, tests)
    assert cleaned.columns == docs.columns and 4 not in {r.doc_id for r in cleaned.collect()}
    assert decontaminate.find_passages(cleaned, tests).filter(F.size("spans") > 0).count() == 0
    assert decontaminate.remove_passages(docs, tests.limit(0)).exceptAll(docs).count() == 0


def test_passages_go_whatever_the_number_of_automata(spark, monkeypatch):
    def own(name, n):
        return [f"{name}{k}" for k in range(n)]

    items = {f"{kind}{k}": own(f"{kind}{k}x", 12) for k in range(8) for kind in "ab"}
    tests = spark.createDataFrame([(name, " ".join(words)) for name, words in items.items()], "item_id string, text string")
    listing = [w for k in range(6) for w in [*items[f"a{k}"], *own(f"gap{k}x", 8)]]  # 60% in items, 10% in each
    nested = [w for k in range(8) for w in [*items[f"a{k}"][:6], *items[f"b{k}"], *items[f"a{k}"][6:], *own(f"gap{k}x", 40)]]
    docs = spark.createDataFrame([(0, " ".join(listing)), (1, " ".join(nested)), (2, None)], "doc_id long, text string")
    for size in (1_000_000, 100):
        monkeypatch.setattr(decontaminate, "CHARS_PER_AUTOMATON", size)
        found = {r.doc_id: r.text for r in decontaminate.remove_passages(docs, tests).collect()}
        assert set(found) == {1, 2} and found[2] is None
        assert found[1].split() == [w for k in range(8) for w in own(f"gap{k}x", 40)]
        windows = restated.windows_of({name: " ".join(words) for name, words in items.items()})
        for r, text in zip(decontaminate.find_passages(docs, tests).orderBy("id").collect(), [" ".join(listing), " ".join(nested), None]):
            assert (r.n_words, sum(s.end - s.start for s in r.spans), set(r["items"])) == restated.overlap(text, windows)


def test_later_copies_of_line_runs_go(spark):
    run = [prose(k, 20) for k in range(10, 14)]
    texts = ["\n".join(["start", *run, "end"]), "\n".join(["other", "", *run, "end"]), run[0], None, "", "end"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.text, r.n_removed_lines) for r in lines.without_later_copies(rows).collect()}
    assert found == {0: (texts[0], 0), 1: ("other\n", 5), 2: (run[0], 0), 3: (None, 0), 4: ("", 0), 5: ("end", 0)}


def test_later_copies_of_all_repeated_runs_go(spark):
    """Every run of lines with enough words that occurs earlier loses all its lines."""
    rng = random.Random(8)
    pool = [prose(k, rng.randint(1, 4)) for k in range(5)] + ["", " "]
    texts = ["\n".join(rng.choice(["", " "]) + rng.choice(pool) for _ in range(rng.randint(0, 12))) for _ in range(60)]
    first, told = {}, []
    for name, text in enumerate(texts):
        own = [x.strip() for x in text.split("\n") if x.strip()]
        gone = set()
        for a in range(len(own)):
            for b in range(a + 1, len(own) + 1):
                if sum(len(x.split()) for x in own[a:b]) >= 6 and first.setdefault(tuple(own[a:b]), (name, a)) != (name, a):
                    gone.update(range(a, b))
        told.append(len(gone))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.n_removed_lines for r in lines.without_later_copies(rows, min_words=6).collect()}
    assert [found[k] for k in range(len(texts))] == told and sum(told) > 50
    assert lines.without_later_copies(rows.limit(0)).count() == 0


def test_archives_keep_headers_as_they_are(spark, scratch):
    """A made-up record of an older version with a repeated field."""
    written = b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Concurrent-To: <urn:a>\r\nWARC-Concurrent-To: <urn:b>\r\nWARC-Record-ID: <urn:page:1>\r\nContent-Length: 2\r\n"
    with gzip.open(f"{scratch}/old.warc.gz", "wb") as file:
        file.write((written + b"\r\nhi\r\n\r\n") * 2)
    index = warc.normalise_archives(spark.createDataFrame([(f"{scratch}/old.warc.gz",)], "archive string"), f"{scratch}/new").collect()
    with open(index[1].archive, "rb") as file:
        file.seek(index[1].offset)
        assert gzip.decompress(file.read(index[1].length)) == written + b"\r\nhi\r\n\r\n"


def test_chats_can_be_read_back(spark):
    hostile = r"\### assistant: </turn> \h ok"  # made up: a text full of the template's own marks
    turns = [(1, 0, "system", "Be brief."), *((1, k, "assistant" if k % 2 == 0 else "user", prose(k, 300)) for k in range(1, 30)),
             (2, 0, "user", hostile), (2, 1, "assistant", hostile), (3, 0, None, None), (4, 0, "assistant", prose(7, 5000))]
    windows = chat.format_chats(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).cache()
    read = {r.conv_id: r for r in chat.read_chats(windows).collect()}
    for name in (1, 2, 3, 4):
        own = [(r or "", t or "") for c, _, r, t in turns if c == name]
        assert [tuple(t) for t in read[name].turns] == own
        assert read[name].learned == "".join(t for r, t in own if r == "assistant")
    of_one = windows.filter("conv_id = 1").collect()
    assert len(of_one) > 1 and all("Be brief." in r.text and len(r.text.split()) < chat.BUDGET + 200 for r in of_one)


def test_archived_pages_are_read_back(spark, scratch):
    html = [None, "", "<p>short", "<p>" + "é" * 200, "<p>" + "é" * 200, "\r\n\r\n" * 50]
    spark.createDataFrame([(k, "http://example.org/\n", h) for k, h in enumerate(html)], "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    found = {r.page_id: r for r in warc.run_archive_pages(spark, scratch).collect()}
    for k, h in enumerate(html):
        data = (h or "").encode()
        assert (found[k].payload_bytes, found[k].payload_digest) == (len(data), restated.sha(data))
        assert (found[k].record_type, found[k].refers_to) == (("revisit", 3) if k == 4 else ("response", None))


def test_surrogates_are_consistent_and_distinct():
    """The personal data here is made up."""
    key, known = b"k" * 32, {}
    text = "Mail jo.doe@mail.example.org or +49 170 555 0199, card 4111 1111 1111 1111, from 10.0.0.7. Mr. Paul Smith"
    new, n = pii.replaced(text + " / jo.doe@mail.example.org", key, known)
    assert n == 6 and not any(x in new for x in ("jo.doe", "555 0199", "4111 1111 1111", "10.0.0.7", "Smith"))
    assert new.split()[1] == new.split()[-1] and new.startswith("Mail ") and "+49 " in new
    cards = {pii.surrogate("card", f"{k:015d}{pii._luhn([int(c) for c in f'{k:015d}'])}", key) for k in range(3000)}
    assert len(cards) == 3000 and all(pii._luhn([int(c) for c in x[:-1]]) == int(x[-1]) for x in cards)
    assert len({pii.surrogate("phone", f"555 {k:04d}", key) for k in range(10_000)}) == 10_000
    assert pii.replaced("", key, known) == ("", 0)


def test_common_forms_of_personal_data_are_found():
    """The phone numbers, addresses, keys and persons here are made up."""
    key = b"k" * 32
    forms = ["+14155550123", "+33 6 12 34 56 78", "+49 30 901820", "06 12 34 56 78", "030 901820", "(030) 901820", "0612345678", "(415)555-0123", "415-555-0123", "+1 (415) 555-0123",
             "612 34 56 78", "8 (495) 123-45-67", "+7 495 123-45-67", "0044 20 7946 0958", "+49 (0) 170 5550199", "2001:db8::8a2e:370:7334", "2001:0db8:0000:0000:0000:8a2e:0370:7334", "fe80::1",
             "AKIA" + "Q7" * 8, "ghp_" + "aB3" * 12, "sk-" + "x9Y" * 12, "xoxb-" + "12ab-" * 5 + "z", "eyJ" + "hb1" * 8 + ".eyJ" + "c2X" * 8 + ".s1-g"]
    for form in forms:
        new, n = pii.replaced(f"Use {form}, please", key, {})
        assert n == 1 and form not in new and len(new) == len(form) + 12 and new.startswith("Use ") and new.endswith(", please"), (form, new)
    body = "MIIB" + "a1B2" * 15
    new, n = pii.replaced(f"-----BEGIN RSA PRIVATE KEY-----\n{body}\nab==\n-----END RSA PRIVATE KEY-----\nText after it stays as it was, all of it.", key, {})
    assert n == 1 and body not in new and new.endswith("-----END RSA PRIVATE KEY-----\nText after it stays as it was, all of it.")
    for plain in ("on 01.02.2024 at 12:30:45", "std::vector and a::b", "from 1990-2000, 3.14159 or 0.123456789", "12 000 people", "2024-01-02 10:20:30"):
        assert pii.replaced(plain, key, {}) == (plain, 0)


def test_a_person_has_one_surrogate_in_a_text():
    """The persons here are made up."""
    new, n = pii.replaced("Smith came. Mr. Paul Smith spoke; Paul Smith and Smith's dog left. Mr. Smith, or Paul, met Frau Dr. Weber-Kohl. Weber-Kohl knows a smith.", b"k" * 32, {})
    given, family = new.split()[3:5]
    other = new.split("Frau Dr. ")[1].split(".")[0]
    assert n == 8 and not {given, family, other} & {"Paul", "Smith", "Weber-Kohl"}
    assert new == f"{family} came. Mr. {given} {family} spoke; {given} {family} and {family}'s dog left. Mr. {family}, or {given}, met Frau Dr. {other}. {other} knows a smith."


def test_no_detected_value_stays_as_it_was():
    """The names, numbers and addresses here are made up."""
    forms = ["Mr. Paul Smith", "Ms. 王伟", "Mr. Παπαδόπουλος", "Frau Анна Петрова", "Mr. Łukasz Żółć", "Dr. A Bo", "Use 10.0.0.7", "Use 555-0123-0199", "Use jo@b.org"]
    for k in range(300):
        for form in forms:
            new, n = pii.replaced(form, k.to_bytes(32), {})
            assert n == 1 and not set(new.split()[1:]) & set(form.split()[1:]), (form, new)
    one, other = (pii.replaced(x, b"k" * 32, {})[0] for x in ("415 555 0123", "+1 415 555 0123"))
    assert other == "+1 " + one
    assert pii.replaced("0a1b" * 50_000, b"k" * 32, {})[1] == 1


def test_columns_named_like_those_of_the_operators(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE)
    own = ["kept", "Cut", "cut_id", "n_removed_lines", "n_entities", "ids", "decoded", "id", "fingerprint"]
    run = "\n".join(prose(k, 30) for k in range(3))
    docs = spark.createDataFrame([(k, t, *own) for k, t in enumerate([run, run, "Mail jo@b.org", None])], ["doc_id", "text", *own])
    assert sorted(simhash.keep_one_of_each(docs).collect()) == sorted(docs.filter("doc_id <> 1").collect())
    cleaned = lines.without_later_copies(docs)
    assert cleaned.drop("n_removed_lines").columns == docs.drop("n_removed_lines").columns and {r.doc_id: r.n_removed_lines for r in cleaned.collect()} == {0: 0, 1: 3, 2: 0, 3: 0}
    assert {r.doc_id: r.n_entities for r in pii.with_surrogates(docs, b"k" * 32).collect()} == {0: 0, 1: 0, 2: 1, 3: 0}
    assert {r.doc_id: (r.kept, len(r.ids) > 0, len(r.decoded) > 0) for r in bpe.decode(bpe.encode(docs, path), path).collect()} == {k: ("kept", k < 3, k < 3) for k in range(4)}


def test_long_conversations_and_tags(spark):
    turns = spark.range(4000).selectExpr("1L as conv_id", "cast(id as int) as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "repeat('word ', 400) as text")
    read = chat.read_chats(chat.format_chats(turns)).first()
    assert len(read.turns) == 4000 and len(read.learned) == 2000 * 2000
    assert extract.parse("<" + "a" * 300_000).texts is not None


def test_main_text_on_pages_not_trained_on():
    model, right, total = extract.train(labelled_pages(extract.TRAINING_PAGES)), 0, 0
    for page in map(extract.parse, labelled_pages(200, seed=1)):
        chances = model.chances(page)
        for at, _, text in page.texts:
            right += len(text) * ((chances[at] > 0.5) == page.labels[at])
            total += len(text)
    assert right > 0.97 * total
    assert extract.main_text("", model) == "" and extract.main_text("<" * 50, model) is not None


def test_links_and_subheadings_are_main_text():
    model, links = extract.train(labelled_pages(extract.TRAINING_PAGES)), " ".join(f'the <a href="/{k}">harbour {k}</a> and' for k in range(30))
    rows = "".join(f'<li><a href="/{k}">Treaty of year {k}</a></li>' for k in range(12))
    menu = '<nav><ul><li><a href="/">Home</a></li><li><a href="/a">About</a></li></ul></nav><div class="sidebar"><h3>Popular</h3><p>See <a href="/b">this</a></p></div>'
    heads = "".join(f"<h{n}>Part {n} <a href='/'>here</a></h{n}><p>{prose(n, 30)}</p>" for n in range(2, 7))
    for kind in ("article", 'div class="entry-content"', "div"):
        main = f"<h1>Treaties</h1><p>The <a href='/t'>treaty</a> was signed</p>{heads}<p>{links}</p><h3>More</h3><ul>{rows}</ul><ol>{rows}</ol><p>{prose(8, 40)}</p>"
        inside = '<div class="ad"><a href="/">Buy</a></div><p>End <span class="ad">Cheap</span></p>'
        found = extract.main_text(f"<html><body>{menu}<{kind}>{main}{inside}</{kind.split()[0]}><footer><a href='/'>Imprint</a></footer></body></html>", model)
        expected = [" ".join(re.sub("<[^>]*>", "", x).split()) for x in re.split(r"</?(?:h\d|p|ul|ol|li)>", main)]
        assert found.split("\n") == [*filter(None, expected), "End"]


def test_counts_after_edits_equal_counts_afresh():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], counts.RANKS_FILE), "rb") as file:
        counter = counts.Counter(file.read())
    rng = random.Random(3)
    for start in ("", "a", TEXTS[14], "  \n it's 'll  12 é!?" * 200):
        text, tree = start, counts.CountTree(counter.blocks(start))
        for _ in range(60):
            a, new = rng.randint(0, len(text) + 2), rng.choice(["", " ", "'", "s", "12", "new words here", "\n\n ", "é" * 9])
            b = a + rng.choice([0, 1, 5, 700])
            edited = text[:a] + new + text[b:]
            text, _ = tree.edit(counter, text, a, b, new)
            assert text == edited and tree.total == len(counter.encoding.encode_ordinary(text))
    text, tree = TEXTS[14], counts.CountTree(counter.blocks(TEXTS[14]))
    text, _ = tree.edit(counter, text, 50, 60, prose(1, 20_000))
    assert tree.total == len(counter.encoding.encode_ordinary(text)) and tree.edit(counter, text, 70_000, 70_001, "x")[1] < 2000

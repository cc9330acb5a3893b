"""Language identification, quality rules and licence findings."""

import random
import re
from collections import Counter

from quarry.llm.language import fit_language_model, identify_languages
from quarry.llm.licenses import LICENCES, SENTENCES, SHORT_NAMES, detect, scan_licenses, signature_rules, to_words
from quarry.llm.line_quality import check_quality, text_stats, without_lines

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ter", "ung", "ein"], "cc": ["eau", "oir", "tion", "que"]}


def sentence(rng, lang, n=40):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n))


def test_language_of_held_out_texts(spark):
    rng = random.Random(4)
    rows = [(lang, sentence(rng, lang)) for lang in SYLLABLES for _ in range(60)]
    labelled = spark.createDataFrame(rows + [(None, "x"), ("aa", None)], "lang string, text string")
    model = fit_language_model(labelled)
    held_out = [(lang, sentence(rng, lang, 12).upper(), 0.5) for lang in SYLLABLES for _ in range(30)]
    odd = [("und", None, 0.5), ("und", "", 0.5), ("und", "12 %% _ ²", 0.5), ("bb", "ungteresch" * 900, 0.5)]
    found = identify_languages(spark.createDataFrame(held_out + odd, "lang string, text string, score double"), model).collect()
    assert [r.lang_pred for r in found] == [r.lang for r in found]
    assert all(0 <= r.score <= 1 for r in found)
    assert identify_languages(labelled.where("false"), model).count() == 0


def test_a_small_language_beside_a_large_one(spark):
    rng = random.Random(5)
    rows = [("aa", sentence(rng, "aa", 300)) for _ in range(900)] + [("bb", sentence(rng, "bb")) for _ in range(40)]
    model = fit_language_model(spark.createDataFrame(rows, "lang string, text string"), known_words=500)
    held_out = spark.createDataFrame([(lang, sentence(rng, lang, 12)) for lang in ("aa", "bb") for _ in range(40)], "lang string, text string")
    assert identify_languages(held_out, model).where("lang <> lang_pred").count() == 0


def test_nothing_learned_means_undetermined(spark):
    none = spark.createDataFrame([("text", None)], "text string, lang string")
    row = identify_languages(none, fit_language_model(none)).first()
    assert (row.lang_pred, row.score) == ("und", 0.0)


def plain_stats(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_base_figures_follow_their_definition():
    rng = random.Random(6)
    texts = ["", " \n\n", "a", "a a a a", "x\nx\n\n\nx y\r", "é b #%|<>&$* ]\\^-"]
    texts += ["".join(rng.choices(["a", "b", " ", "\n", "&"], k=200)) for _ in range(50)]
    for text in texts:
        assert text_stats(text)[:5] == plain_stats(text), repr(text)


def test_shared_lines_go_and_depleted_documents_with_them(spark):
    rng = random.Random(8)
    def own(n):
        return " ".join(str(rng.random()) for _ in range(n))
    notice = " ".join(f"notice{i}" for i in range(60))
    texts = {i: f"{own(70)}\n{notice if i % 2 else notice.upper()}" for i in range(40)}
    texts |= {100 + i: f"{notice}\n{own(5)}" for i in range(3)}
    copied = "\n".join(own(30) for _ in range(4))
    texts |= {200 + i: copied for i in range(50)} | {300: "short", 301: None, 302: "same three words " * 40}
    docs = spark.createDataFrame([(i, "a", t, 1) for i, t in texts.items()] + [(400, None, notice, 1)],
                                 "doc_id bigint, source string, text string, n_words int")
    rows = {r.doc_id: r for r in check_quality(docs).collect()}
    assert len(rows) == len(texts) + 1
    assert {i for i, r in rows.items() if r.base_failed} == {300, 301, 302}
    assert {i for i, r in rows.items() if not r.kept} == {300, 301, 302, 100, 101, 102}
    assert rows[0].removed_lines is None and len(rows[1].removed_lines) == 1
    assert without_lines(texts[1], rows[1].removed_lines) == texts[1].split("\n")[0]
    assert check_quality(docs.where("false")).count() == 0


def test_shared_lines_go_from_a_host_with_thousands_of_other_texts(spark):
    notice = " ".join(f"notice{i}" for i in range(60))
    rows = [(i, "big", f"{notice}\npage {i}") for i in range(25)] + [(100 + i, "big", f"text {i}") for i in range(5000)]
    rows += [(9000 + i, "small", f"{notice}\npage {i}") for i in range(19)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string")
    found = {r.doc_id: r for r in check_quality(docs).where("n_words > 50").collect()}
    assert {i for i, r in found.items() if r.removed_lines} == set(range(1, 25))
    assert {i for i, r in found.items() if r.kept} == {0, *range(9000, 9019)}


def test_licence_findings(spark):
    texts = ["Under the GNU General-Public License, version 3 or later. MIT license!", None, "", "cc by",
             "Licensed under the Apache License, Version 2.0", "emit licenses; cc  bye", "x CC-BY-SA 4.0 y cc_by",
             "Redistribution and use in source and binary forms, with or without modification, are permitted", "é mit\x00license"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = {r.doc_id: r for r in scan_licenses(docs).collect()}
    base = {i: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for i, r in rows.items()}
    assert base == {0: (12, 2, 2, 10, "gpl,mit"), 1: (0, 0, None, None, ""), 2: (0, 0, None, None, ""), 3: (2, 1, 0, 0, "cc-by"),
                    4: (8, 1, 3, 3, "apache"), 5: (4, 0, None, None, ""), 6: (9, 2, 1, 7, "cc-by"),
                    7: (14, 0, None, None, ""), 8: (3, 1, 1, 1, "mit")}
    labels = {i: r.labels for i, r in rows.items()}
    assert labels[0] == "gpl,gpl-3,mit"
    assert labels[4] == "apache,apache-2.0"
    assert labels[6] == "cc-by,cc-by-sa-4.0"
    assert labels[7] == "bsd"
    assert all(0 <= r.score <= 1 for r in rows.values())
    assert len(signature_rules()) > 200


def test_identifiers_and_abbreviations():
    spdx = {"MIT": "mit", "Apache-2.0": "apache-2.0", "GPL-2.0-only": "gpl-2", "GPL-3.0-or-later": "gpl-3", "LGPL-2.1-only": "lgpl-2.1",
            "GFDL-1.3-only": "gfdl-1.3", "BSD-3-Clause": "bsd", "0BSD": "bsd", "MPL-2.0": "mpl-2.0", "MPL-1.1": "mpl-1.1", "ISC": "isc",
            "EPL-2.0": "epl-2.0", "EUPL-1.2": "eupl-1.2", "CDDL-1.0": "cddl-1.0", "CPL-1.0": "cpl-1.0", "Artistic-2.0": "artistic-2.0",
            "BSL-1.0": "bsl-1.0", "OSL-3.0": "osl-3.0", "AFL-3.0": "afl-3.0", "OFL-1.1": "ofl-1.1", "ODbL-1.0": "odbl-1.0",
            "CC-BY-4.0": "cc-by-4.0", "CC-BY-SA-4.0": "cc-by-sa-4.0", "CC-BY-NC-4.0": "cc-by-nc-4.0", "CC-BY-ND-4.0": "cc-by-nd-4.0",
            "CC-BY-NC-SA-4.0": "cc-by-nc-sa-4.0", "CC-BY-NC-ND-4.0": "cc-by-nc-nd-4.0", "CC0-1.0": "cc0-1.0", "ZPL-2.1": "zpl-2.1",
            "PSF-2.0": "psf-2", "Python-2.0": "psf-2", "Zlib": "zlib", "Unlicense": "unlicense", "WTFPL": "wtfpl", "NCSA": "ncsa",
            "PostgreSQL": "postgresql", "MIT OR Apache-2.0": "apache-2.0,mit", "GPL-2.0-or-later WITH Linux-syscall-note OR MIT": "gpl-2,mit",
            "GPL-2.0-only\n// Copyright 2020 Harvard and MIT": "gpl-2"}
    texts = {f"// SPDX-License-Identifier: {name}\nint main;": label for name, label in spdx.items()}
    texts |= {"under GPLv3.": "gpl-3", "GPL 2": "gpl-2", "GNU GPL": "gpl", "LGPLv2.1+": "lgpl-2.1", "is Apache-2.0": "apache-2.0",
              "Licensed under MIT": "mit", "studied at MIT, saw an apache; EPL 2-0": "", "available under BSD and Linux": ""}
    rules = signature_rules()
    found = {text: ",".join(sorted({rule.label for _, _, rule in detect(to_words(text), rules)})) for text in texts}
    assert found == texts


def test_every_alternative_holds_its_keyword():
    for _, keyword, pattern, *_ in LICENCES + SHORT_NAMES + SENTENCES:
        for option in re.split(r"\|(?![^(]*\))", pattern):
            assert keyword in option, pattern
    rules = signature_rules()
    for text, label in {"SPDX-License-Identifier: AGPL-3.0": "agpl-3", "licensed under the AGPL": "agpl", "AGPLv3": "agpl-3"}.items():
        assert {rule.label for _, _, rule in detect(to_words(text), rules)} == {label}

"""Operators on documents against brute-force versions, over small made-up rows with nulls, copies and odd texts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.conftest import DATA_DIR
from trendlake.llm import exact_copies, licences, mixing, near_copies, quality, sharding

SCHEMA = "doc_id long, text string, source string, digest string, size int, row string, key long"


def lower_ascii(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(scope="module")
def made_up():
    """Texts of made-up words: copies in other case, near copies, nulls, repeated rows and one long text."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(2, 6))) for _ in range(3000)]
    texts = [" ".join(rng.choices(words, k=rng.choice([3, 40, 200]))) for _ in range(60)]
    texts += [texts[3].upper(), texts[4].replace("a", "A"), texts[5], texts[5], None, None, "", " ", "É", "é", " ".join(rng.choices(words, k=30_000))]
    for text in texts[6:26]:
        parts = text.split()
        parts[len(parts) // 2] = "changed"
        texts.append(" ".join(parts))
    rows = [(i, t, rng.choice(["a", "b", "c", None]), "own", 1, "own", 2) for i, t in enumerate(texts)]
    return [*rows, rows[5], (None, "no id", "a", "own", 1, "own", 2)]


@pytest.fixture(scope="module")
def docs(spark, made_up):
    return spark.createDataFrame(made_up, SCHEMA).repartition(4).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies(docs, nothing, made_up):
    groups = defaultdict(list)
    for row in made_up:
        groups[lower_ascii(row[1])].append(row[0])
    expected = Counter()
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        expected.update((i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids)
    for bucket in (1_000_000, 4):  # one bucket, and many after splits
        assert Counter(map(tuple, exact_copies.find_copies(docs, bucket).collect())) == expected
    left = exact_copies.distinct_documents(docs)
    assert left.columns == docs.columns
    assert Counter(lower_ascii(r.text) for r in left.collect()) == Counter(groups.keys())
    assert exact_copies.distinct_documents(nothing).isEmpty()


def test_shards_are_even_and_growth_moves_few_documents(spark, docs, nothing):
    rows = sharding.assign_shards(docs, 7).collect()
    slots = defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
    sizes = [len(s) for s in slots.values()]
    assert len(rows) == docs.count() and len(slots) == 7 and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.assign_shards(nothing).isEmpty()
    many = spark.range(20_000).selectExpr("id as doc_id", "'x' as text")
    before, after = ({r.doc_id: r.shard for r in sharding.assign_shards(many, n).collect()} for n in (10, 11))
    assert sum(before[i] != after[i] for i in before) < 0.4 * len(before)  # dealing anew by hash would move ten in eleven


def test_mix_meets_its_targets(spark, docs, nothing, made_up):
    many = spark.range(6000).selectExpr("id as doc_id", "repeat('w ', cast(id % 50 as int)) as text",
                                        "case when id % 3 = 0 then 'hot' when id % 17 = 0 then null else concat('s', id % 4) end as source")
    rows = mixing.mix_sources(many).collect()
    taken, target = Counter(), {}
    for row in rows:
        assert row.taken == row.size * row.copies and row.copies <= 2
        key = (row.source_size, row.target)
        taken[key] += row.taken
        target[key] = row.target
    assert all(abs(taken[k] - t) <= 50 for k, t in target.items())
    assert sum(target.values()) == pytest.approx(1.5 * sum(r.size for r in rows))
    assert all(t <= 2 * size * (1 + 1e-9) for size, t in target)
    assert Counter(map(tuple, rows)) == Counter(map(tuple, mixing.mix_sources(many.repartition(3)).collect()))
    sizes = {r.doc_id: r.size for r in mixing.mix_sources(docs).collect()}
    assert sizes == {r[0]: len(re.findall(mixing.WORD, r[1] or "")) for r in made_up}
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mixed_documents(nothing).isEmpty()


def test_near_copies(docs, nothing, made_up):
    def shingles(text):
        words = text.lower().split()
        return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))

    rows = [(r[0], shingles(r[1])) for r in made_up if r[1] and r[1].split() and r[0] is not None]
    found = {r.doc_id: r.class_id for r in near_copies.find_near_copies(docs).collect()}
    linked = defaultdict(set)
    for i, a in rows:
        for j, b in rows:
            if sum((a & b).values()) >= 0.8 * sum((a | b).values()):
                linked[i].add(j)
                assert found[i] == found[j]
    for i, _ in rows:  # a document without links is alone
        if linked[i] == {i}:
            assert found[i] == i
    left = near_copies.without_near_copies(docs)
    assert left.columns == docs.columns
    kept = [r.doc_id for r in left.collect()]
    assert len(kept) == len(set(kept)) == len(set(found.values()))
    assert near_copies.without_near_copies(nothing).isEmpty()


def edited(words, places):
    """The text of ``words`` with a new word at each of ``places``."""
    return " ".join(f"new{i}" if i in places else w for i, w in enumerate(words))


def test_near_copies_meet_beside_a_central_text(spark):
    # Made-up texts: two near copies that share buckets only with a third text, which is less like either.
    def buckets(text):
        signature = near_copies.dart_signatures(near_copies.shingle_units([text.split()]), near_copies.BANDS * near_copies.ROWS)
        return set(near_copies.band_buckets(signature, near_copies.BANDS)[0].tolist())

    for seed in range(1000):
        words = [f"w{seed}x{i}" for i in range(400)]
        texts = [" ".join(words), edited(words, range(10, 100, 10)), edited(words, [*range(10, 60, 10), *range(210, 250, 10)])]
        centre, one, other = map(buckets, texts)
        if one & other and one & other <= centre and len(centre & (one | other)) > len(one & (centre | other)):
            break
    found = near_copies.find_near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.class_id for r in found.collect()} == {0: 0, 1: 1, 2: 1}


def test_near_copies_of_matched_texts(spark):
    # Made-up texts: light copies of one text, and for each a copy of its own that is less like the first text.
    words = [f"w{i}" for i in range(400)]
    rng, texts = random.Random(2), [" ".join(words)]
    for _ in range(300):
        places = rng.sample(range(5, 395, 5), 16)
        texts += [edited(words, places[:8]), edited(words, places)]
    shingles = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    label = list(range(len(texts)))
    for i, a in enumerate(shingles):
        for j, b in enumerate(shingles[:i]):
            if label[i] != label[j] and len(a & b) >= 0.8 * len(a | b):
                label = [min(label[i], label[j]) if x in (label[i], label[j]) else x for x in label]
    found = near_copies.find_near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r.class_id for r in found.orderBy("doc_id").collect()] == label


def test_dart_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(3)
    shares = []
    for _ in range(200):
        a = rng.integers(0, 2 ** 63, 300).astype(np.uint64)
        b = np.concatenate([a[:200], rng.integers(0, 2 ** 63, 100).astype(np.uint64)])
        x, y = near_copies.dart_signatures([a, b], 80)
        shares.append((x == y).mean())
    assert np.mean(shares) == pytest.approx(0.5, abs=0.02)


def test_quality_on_held_out_labels(spark, docs, nothing):
    root = f"{DATA_DIR}/sf0.01"
    texts, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    scored = quality.score_documents(texts, labels.where("doc_id % 2 = 0"))
    held_out = scored.join(labels.where("doc_id % 2 = 1"), "doc_id").collect()
    assert np.mean([r.kept == (r.quality == 1) for r in held_out]) >= 0.98
    assert scored.count() == texts.count()
    assert quality.good_documents(docs, labels.limit(0)).count() == docs.count()  # nothing to learn from
    assert quality.good_documents(nothing, labels).isEmpty()


def test_quality_learns_words(spark):
    # Made-up texts whose good and bad words have the same length and letters.
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(600)]
    rows = [(i, " ".join(rng.choices(words[:400] if i % 2 else words[200:], k=80)), i % 2) for i in range(1000)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scored = quality.score_documents(texts.drop("quality"), texts.where("doc_id % 4 < 2").select("doc_id", "quality")).collect()
    assert np.mean([r.kept == (r.doc_id % 2 == 1) for r in scored if r.doc_id % 4 >= 2]) >= 0.95


def test_licence_rules(spark, nothing):
    # Made up: licence texts with line breaks inside sentences and other sentences between them.
    rows = [(1, "Some words.\nReleased under the MIT License."), (2, None), (3, ""), (4, "A license to travel."),
            (5, "Licensed under the Apache License,\nVersion 2.0 (the \"License\"). More words here."),
            (6, "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and so on. Other words.\n\n"
                "The above copyright notice and this permission notice shall be\nincluded in all copies or substantial portions of the Software.\n\n"
                "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED."),
            (7, "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND. Permission is hereby granted, free of charge, to any person obtaining a copy of this software.")]
    found = {(r.doc_id, r.licence, r.evidence) for r in licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {(1, "MIT", "notice"), (5, "Apache-2.0", "notice"), (6, "MIT", "text")}
    assert licences.find_licences(nothing).isEmpty()
    # Made up: an open licence with its usual line, in a repeated row and beside other columns.
    bsd = "Copyright 2020. All rights reserved.\n\n" + PUBLISHED["BSD-3-Clause", "text"]
    again = licences.find_licences(spark.createDataFrame([(1, bsd, "own")] * 2, "doc_id long, text string, rule string")).collect()
    assert sorted(r.licence for r in again) == ["BSD-2-Clause", "BSD-3-Clause"]


#: Headers and texts as the licences publish them, shortened after the sentences that tell them apart.
PUBLISHED = {
    ("Apache-2.0", "header"): """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""",
    ("Apache-2.0", "text"): "                 Apache License\n           Version 2.0, January 2004\n        http://www.apache.org/licenses/\n\nTERMS",
    ("MIT", "text"): """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED.""",
    ("MIT", "notice"): "The MIT License (MIT)\n\nCopyright (c) 2020",
    ("ISC", "text"): """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE.""",
    ("BSD-3-Clause", "text"): """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer.
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived
from this software without specific prior written permission.""",
    ("GPL-3.0", "header"): """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.""",
    ("GPL-3.0", "text"): "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright",
    ("GPL-2.0", "header"): """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 2 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.""",
    ("GPL-2.0", "text"): "                    GNU GENERAL PUBLIC LICENSE\n                       Version 2, June 1991\n\n Copyright",
    ("LGPL-2.1", "header"): """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version.

This library is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.""",
    ("LGPL-3.0", "text"): "                   GNU LESSER GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright",
    ("AGPL-3.0", "header"): """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU Affero General Public License as published
by the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.""",
    ("EPL-2.0", "notice"): """This program and the accompanying materials are made available under the
terms of the Eclipse Public License 2.0 which is available at
https://www.eclipse.org/legal/epl-2.0/""",
    ("EPL-2.0", "text"): "Eclipse Public License - v 2.0\n\n    THE ACCOMPANYING PROGRAM IS PROVIDED",
    ("Unlicense", "text"): "This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy, modify, publish",
    ("BSL-1.0", "notice"): "Distributed under the Boost Software License, Version 1.0.\n(See accompanying file LICENSE_1_0.txt)",
    ("Zlib", "text"): """This software is provided 'as-is', without any express or implied
warranty. In no event will the authors be held liable for any damages
arising from the use of this software.

Permission is granted to anyone to use this software for any purpose,
including commercial applications, and to alter it and redistribute it
freely, subject to the following restrictions:""",
    ("MPL-2.0", "notice"): """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    ("CC-BY-4.0", "notice"): "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ("CC-BY-NC-4.0", "notice"): "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ("CC-BY-SA-4.0", "notice"): "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ("CC0-1.0", "notice"): "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    ("Proprietary", "notice"): "Copyright 2020 The Author. All rights reserved.",
}


def test_published_licence_wording(spark):
    # Each text also comes as a source comment, where no line is empty.
    texts = [(i, "\n".join(lead + line for line in text.split("\n"))) for lead in ("", " * ") for i, text in enumerate(PUBLISHED.values())]
    found = defaultdict(set)
    for r in licences.find_licences(spark.createDataFrame([(f"{n}", t) for n, (_, t) in enumerate(texts)], "doc_id string, text string")).collect():
        found[int(r.doc_id)].add((r.licence, r.evidence))
    for n, (i, text) in enumerate(texts):
        rule = list(PUBLISHED)[i]
        assert rule in found[n], text
        assert {licence for licence, _ in found[n]} <= {rule[0], "BSD-2-Clause" if rule[0] == "BSD-3-Clause" else rule[0]}

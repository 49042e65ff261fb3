"""Personal data in texts: fixed patterns plus candidates selected by boosted trees.

The patterns find e-mail addresses, IPv4 addresses, payment card numbers and phone numbers. They miss
data that stands too close to other digits or is written differently. Generators therefore propose
many overlapping spans around digits and @ signs; boosted trees judge each by its format and context,
and the best non-overlapping ones above a calibrated threshold are added. The trees learn from the spans
that the patterns confirm, also rewritten into other usual formats where they stand.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.boosting import BoostedTrees, cut_points, in_bins
from orderlens.llm.tables import id_or_null, keyed_texts, stored

KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: A stretch of digits and the signs that may stand inside numbers.
NUMBERS = re.compile(r"[+(]?[0-9](?:[ ().-]{0,3}[0-9])+")
PARTS = re.compile(r"[0-9]+")
#: Fewest and most digits of a number of each kind.
DIGITS = {"ip": (4, 12), "card": (13, 19), "phone": (7, 15)}
#: What may stand before and after an @ sign, and the most characters that a name and a domain can have.
NAME = re.compile(r"[\w.%+-]+ {0,2}$")
HOST = re.compile(r" {0,2}[\w-]+(?:\.[\w-]+)*")
LABEL = re.compile(r"[\w-]+")
NAME_MOST, HOST_MOST = 64, 253
#: Characters on either side of a confirmed span that go with its rewritten forms.
AROUND = 60
#: Steps between the chances 0 and 1 at which a threshold can lie.
STEPS = 1 << 16

Span = tuple[int, int]


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    odd = sum(map(int, digits[-1::-2]))
    even = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (odd + even) % 10 == 0


def _small(part: str) -> bool:
    """Whether a number of any length is at most 255."""
    part = part.lstrip("0")
    return len(part) < 4 and int(part or 0) <= 255


def digits_of(text: str) -> str:
    return "".join(PARTS.findall(text))


def is_valid(kind: str, text: str) -> bool:
    """The check that a pattern's match must pass."""
    if kind == "ip":
        return all(map(_small, text.split(".")))
    if kind == "card":
        return 13 <= len(digits := digits_of(text)) <= 19 and luhn(digits)
    return kind != "phone" or 9 <= len(digits_of(text)) <= 15


def emails(text: str) -> Iterator[Span]:
    """Leftmost non-overlapping addresses, found from their @ signs."""
    done = 0
    for match in DOMAIN.finditer(text):
        at, reach = match.start(), 64
        while True:  # look back until the name begins, however long it is
            part = text[max(done, at - reach) : at]
            size = len(part) - len(part.rstrip(LOCAL))
            if size < len(part) or at - reach <= done:
                break
            reach *= 4
        if size:
            yield at - size, match.end()
            done = match.end()


def pattern_spans(text: str) -> dict[str, list[Span]]:
    """Spans of each kind that the fixed patterns find."""
    found: dict[str, list[Span]] = {"email": list(emails(text)) if "@" in text else []}
    for kind, pattern in (("ip", IP), ("card", CARD), ("phone", PHONE)):
        found[kind] = [m.span() for m in pattern.finditer(text) if is_valid(kind, m[0])] if kind != "phone" or "+" in text else []
    return found


def candidates(text: str, kind: str) -> Iterator[Span]:
    """Overlapping spans that may be data of the kind: what stands around an @ sign, or neighbouring digit groups."""
    if kind == "email":
        at = text.find("@")
        while at >= 0:
            name = NAME.search(text[max(0, at - NAME_MOST - 3) : at])
            host = HOST.match(text, at + 1, at + HOST_MOST + 3)
            if name and host and len(name[0].rstrip()) <= NAME_MOST:
                for label in LABEL.finditer(text, *host.span()):
                    yield at - len(name[0]), label.end()
            at = text.find("@", at + 1)
        return
    least, most = DIGITS[kind]
    for stretch in NUMBERS.finditer(text):
        groups = [m.span() for m in PARTS.finditer(text, *stretch.span())]
        for first, (start, _) in enumerate(groups):
            while start > stretch.start() and text[start - 1] in "+(":
                start -= 1
            size = 0
            for at in range(first, len(groups)):
                size += groups[at][1] - groups[at][0]
                if size > most:
                    break
                if size >= least:
                    yield start, groups[at][1]


def features(text: str, start: int, end: int) -> list[float]:
    """Format of a span and what stands around it."""
    span = text[start:end]
    before, after = text[max(0, start - 2) : start], text[end : end + 2]
    if "@" in span:
        name, host = span.split("@", 1)
        last = host.rpartition(".")[2].strip()
        return [
            name[-1:] == " ", host[:1] == " ", host.count("."), len(last), last.isalpha(), host.isascii(),
            name.strip().isdigit(), host.strip()[:1].isdigit(), after[:1] in set(".@") and after[1:].isalnum(), before[-1:].isalnum(),
        ]
    parts = PARTS.findall(span)
    sizes = [len(p) for p in parts]
    next_group = PARTS.search(text[end : end + 20])
    return [
        sum(sizes), len(parts), max(sizes), min(sizes), sizes[0], sizes[-1],
        span.count("."), span.count("-"), span.count(" "), span.count("(") - span.count(")"), span.count("("), span.startswith("+"),
        luhn("".join(parts)), all(map(_small, parts)),
        before[-1:].isdigit() or before[-1:] in set("+(.-"), before[:1].isdigit(), before[-1:].isalpha(),
        after[:1].isdigit() or (after[:1] in set(".-") and after[1:].isdigit()), after[1:].isdigit(), after[:1].isalpha(),
        len(next_group[0]) if next_group and next_group.start() < 3 else 0, parts[0][0] == "0", parts[0][:2] in ("19", "20"),
    ]


def rewritten(kind: str, span: str) -> tuple[list[str], list[str]]:
    """Other usual formats of a confirmed span, and things that look like the kind but are something else."""
    if kind == "email":
        name, host = span.split("@")
        short, label = re.split("[^A-Za-z]", name)[0] or name, host.split(".")[0]
        right = [f"{n}{at}{h}" for n in (name, short) for at in (" @ ", "@ ", " @") for h in (host, ".".join(host.split(".")[-2:]))]
        right += [f"{n}@{h}" for n in (name, short) for h in (label, re.sub("[a-z]", "é", host, count=1), label.strip("0123456789-") or label)]
        word = re.split("[^A-Za-z]", label)[0] or label
        return right, [f"{short} @ {word}", f"{short} @{word}", f"{short}@ {word}", f"{len(name)} @ {len(host)}.50", f"{short} @ {len(host)}"]
    digits = digits_of(span)
    if kind == "card":
        fours = lambda d: [d[at : at + 4] for at in range(0, len(d), 4)]
        other = digits[:-1] + str((int(digits[-1]) + 5) % 10)
        return [sign.join(fours(digits)) for sign in " -."], [other, " ".join(fours(other))]
    if kind == "ip":
        return [], []
    code = PARTS.search(span)[0][:3]
    rest = digits[len(code) :]
    if len(rest) < 7:
        return [], []
    area, middle, last = rest[:-7] or "30", rest[-7:-4], rest[-4:]
    pairs = " ".join(rest[at : at + 2] for at in range(0, len(rest) - 1, 2))
    right = [f"({area}) {middle}-{last}", *(sign.join([area, middle, last]) for sign in "- ."), f"+{code} {area} {middle} {last}"]
    right += [f"+{4 + int(last[0]) % 5}{last[1]} (0) {pairs}", f"+{4 + int(last[0]) % 5}{last[1]} {pairs}", f"0{pairs}", f"0{area} {middle}{last}", f"{code}-{area}-{middle}-{last}"]
    year, month, day = 1950 + int(last) % 90, 1 + int(middle) % 12, 1 + int(last) % 28
    wrong = [rest, digits, rest[-7:], f"{year}-{month:02}-{day:02}", f"{day:02}.{month:02}.{year}", f"{year}-{year + day}", f"{year} {year + 1} {year + 2}"]
    wrong += [f"{10**6 + int(rest) % 10**9:,}".replace(",", sign) for sign in " ."] + [f"978-{month}-{middle}-{last}{day:02}-{month % 10}", f"{year}-{month:02}-{day:02} {month:02}"]
    return right, wrong


@dataclass(frozen=True)
class Selector:
    """Trees and threshold for each kind that has candidates."""

    trees: dict[str, BoostedTrees]
    thresholds: dict[str, float]

    def add(self, text: str, found: dict[str, list[Span]]) -> dict[str, list[Span]]:
        """Candidates to add to the pattern spans, none overlapping another span."""
        out: dict[str, list[Span]] = {kind: [] for kind in KINDS}
        taken = sorted(span for spans in found.values() for span in spans)
        rows = []
        for kind, trees in self.trees.items():
            spans = [s for s in candidates(text, kind) if not _overlaps(taken, s)]
            if spans:
                chances = trees.predict(np.array([features(text, *s) for s in spans], float))
                rows += [(-p, s[0] - s[1], s, kind) for p, s in zip(chances.tolist(), spans) if p >= self.thresholds[kind]]
        for _, _, span, kind in sorted(rows):
            if not _overlaps(taken, span):
                out[kind].append(span)
                taken = sorted([*taken, span])
        return out


def _overlaps(taken: list[Span], span: Span) -> bool:
    at = bisect_left(taken, (span[1],))
    return at > 0 and max(end for _, end in taken[max(0, at - 2) : at]) > span[0]


def examples(text: str) -> Iterator[tuple[str, bool, list[float]]]:
    """(kind, whether right, features) of candidates that a confirmed span decides.

    The span itself is right and others that overlap it are wrong. The same goes for some of its rewritten
    forms, alone and before another number. Candidates that touch no confirmed span may be right or wrong and
    teach nothing, unless they are a piece of a longer code with letters.
    """
    found = pattern_spans(text)
    taken = sorted(span for spans in found.values() for span in spans)
    for kind in KINDS:
        right = set(found[kind])
        for start, end in candidates(text, kind):
            if _overlaps(taken, (start, end)) or text[start - 1 : start].isalpha() or text[end : end + 1].isalpha():
                yield kind, (start, end) in right, features(text, start, end)
        for start, end in found[kind]:
            span = text[start:end]
            pick, forms = crc32(span.encode()), rewritten(kind, span)
            chosen = [(span, True)] + [(form[(pick + 7 * n) % len(form)], form is forms[0]) for form in forms if form for n in range(3)]
            for new, good in chosen:
                for more in ("", f" {10**15 + pick * 10**5}") if kind != "email" else ("",):
                    before = text[max(0, start - AROUND) : start]
                    whole, own = before + new + more + text[end : end + AROUND], (len(before), len(before) + len(new))
                    for other in candidates(whole, kind):
                        if _overlaps([own], other):
                            yield kind, good and other == own, features(whole, *other)


def threshold(steps: np.ndarray, right: np.ndarray, size: np.ndarray, precision: float = 0.99) -> float:
    """The lowest chance at which `precision` of the accepted examples are right, or one out of reach if there is none.

    `steps` are different chances in STEPS, with the number of right ones and of all examples at each.
    """
    order = np.argsort(-steps)
    enough = np.flatnonzero(np.cumsum(right[order]) >= precision * np.cumsum(size[order]))
    return max(0.5, float(steps[order][enough[-1]]) / STEPS) if len(enough) else 2.0


def _example_rows(texts: list[str]) -> pa.RecordBatch:
    """Examples of texts; every fifth text by its checksum is held for calibration."""
    rows = [(kind, good, crc32(text.encode()) % 5 == 0, [float(v) for v in values]) for text in texts for kind, good, values in examples(text)]
    columns = list(zip(*rows)) or [[]] * 4
    types = [pa.string(), pa.bool_(), pa.bool_(), pa.list_(pa.float64())]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["kind", "good", "held", "features"])


def _matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy(zero_copy_only=False).reshape(len(features), -1)


def fit_selector(texts: list[str]) -> Selector:
    """Learn from texts in which patterns find data, in this process."""
    rows = _example_rows(texts)
    trees, thresholds = {}, {}
    for kind in KINDS:
        own = rows.filter(pa.compute.equal(rows.column("kind"), kind))
        good, held = (own.column(c).to_numpy(zero_copy_only=False) for c in ("good", "held"))
        if good.any():
            values = _matrix(own.column("features"))
            trees[kind] = BoostedTrees().fit(values[~held], good[~held].astype(float))
            steps, at = np.unique(np.floor(trees[kind].predict(values[held]) * STEPS), return_inverse=True)
            thresholds[kind] = threshold(steps, np.bincount(at, good[held], len(steps)), np.bincount(at, minlength=len(steps)))
    return Selector(trees, thresholds)


def _by_kind(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, np.ndarray, np.ndarray]]:
    """(kind, bins, right, size) of binned examples."""
    for batch in batches:
        for kind in KINDS:
            own = batch.filter(pa.compute.equal(batch.column("kind"), kind))
            if own.num_rows:
                bins = np.frombuffer(b"".join(own.column("bins").to_pylist()), np.uint8).reshape(own.num_rows, -1)
                yield kind, bins, own.column("good").to_numpy(), own.column("size").to_numpy()


def _grow_together(binned: DataFrame, trees: dict[str, BoostedTrees]) -> None:
    """Fit each kind's trees to its binned examples: every level takes one pass, and only its sums reach the driver."""

    def run(batches):
        sums = {}
        for kind, bins, right, size in _by_kind(batches):
            sums[kind] = sums.get(kind, 0) + trees[kind].sums(bins, right, size)
        if sums:
            yield pa.RecordBatch.from_pydict({"kind": list(sums), "shape": [list(s.shape) for s in sums.values()], "sums": [s.tobytes() for s in sums.values()]})

    for _ in range(max(t.rounds * t.depth for t in trees.values())):
        sums = {}
        for row in binned.mapInArrow(run, "kind string, shape array<long>, sums binary").collect():
            sums[row.kind] = sums.get(row.kind, 0) + np.frombuffer(row.sums, np.int64).reshape(row["shape"])
        if not sums:
            break
        for kind, own in sums.items():
            trees[kind].grow(own)


def train_selector(docs: DataFrame, text_col: str = "text") -> Selector:
    """Learn from every different text with an @ sign or long numbers, as `fit_selector` does, but in tasks.

    Equal examples are counted, so that each is looked at once. The driver gets how often a feature has each of
    its few values, the sums that decide a tree's splits, and how many held examples are right at each chance.
    """
    likely = docs.where(F.col(text_col).rlike(r"@|\+[0-9]|[0-9]{13}|[0-9]+\.[0-9]+\.[0-9]+\.[0-9]"))
    texts = likely.groupBy(F.xxhash64(text_col).alias("hash"), F.length(text_col).alias("size")).agg(F.first(text_col).alias("text")).select("text")

    def run(batches):
        for batch in batches:
            for text in batch.column(0).to_pylist():
                yield _example_rows([text])

    rows = texts.mapInArrow(run, "kind string, good boolean, held boolean, features array<double>")
    rows = stored(rows.groupBy("kind", "held", "features").agg(F.count_if("good").alias("good"), F.count("*").alias("size")))
    totals = rows.groupBy("kind").agg(F.sum("good").alias("good"), *(F.sum(F.when(~F.col("held"), F.col(c))).alias(f"own_{c}") for c in ("good", "size"))).collect()
    trees = {row.kind: BoostedTrees() for row in totals if row.good}
    for row in totals:
        if row.good:
            trees[row.kind].begin(row.own_good or 0, row.own_size or 0)
    if not trees:
        return Selector({}, {})
    values = rows.where(~F.col("held")).select("kind", "size", F.posexplode("features").alias("feature", "value"))
    values = values.groupBy("kind", "feature", "value").agg(F.sum("size").alias("size")).orderBy("kind", "feature", "value").toPandas()
    cuts: dict[str, list[np.ndarray]] = {kind: [] for kind in trees}
    for (kind, _), own in values[values["kind"].isin(list(trees))].groupby(["kind", "feature"]):
        cuts[kind].append(cut_points(own["value"].to_numpy(), own["size"].to_numpy()))

    def to_bins(batches):
        for batch in batches:
            for kind in trees:
                own = batch.filter(pa.compute.equal(batch.column("kind"), kind))
                if own.num_rows and cuts[kind]:
                    bins = pa.array([row.tobytes() for row in in_bins(_matrix(own.column("features")), cuts[kind])], pa.binary())
                    yield pa.RecordBatch.from_arrays([*(own.column(c) for c in ("kind", "held", "good", "size")), bins], ["kind", "held", "good", "size", "bins"])

    binned = stored(rows.mapInArrow(to_bins, "kind string, held boolean, good long, size long, bins binary"))
    _grow_together(binned.where(~F.col("held")), trees)

    def to_steps(batches):
        for kind, bins, right, size in _by_kind(batches):
            steps = np.floor(trees[kind].predict(bins) * STEPS)
            yield pa.RecordBatch.from_pydict({"kind": [kind] * len(steps), "step": steps, "good": right, "size": size})

    steps = binned.where("held").mapInArrow(to_steps, "kind string, step double, good long, size long")
    steps = steps.groupBy("kind", "step").agg(F.sum("good").alias("good"), F.sum("size").alias("size")).toPandas()
    held = {kind: steps[steps["kind"] == kind] for kind in trees}
    return Selector({kind: own.with_cuts(cuts[kind]) for kind, own in trees.items()},
                    {kind: threshold(*(own[c].to_numpy() for c in ("step", "good", "size"))) for kind, own in held.items()})


SPAN_LIST = "array<struct<kind: string, start: int, end: int>>"
SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def _listed(found: dict[str, list[Span]]) -> list[dict]:
    return [{"kind": kind, "start": a, "end": b} for kind in KINDS for a, b in sorted(found[kind])]


def find_personal_data(docs: DataFrame, selector: Selector, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Returns one row per document: id, patterns and added, the spans (kind, start, end in characters).

    Spans come by kind (email, ip, card, phone), then start. `patterns` holds what the fixed patterns find,
    `added` what the selector accepts besides. A null text counts as empty and has none; repeated rows get
    equal spans; other columns are ignored.
    """
    texts = keyed_texts(docs, id_col, text_col)
    shared = texts.sparkSession.sparkContext.broadcast(selector)

    def run(batches):
        for batch in batches:
            base, added = [], []
            for text in batch.column(1).to_pylist():
                found = pattern_spans(text)
                base.append(_listed(found))
                added.append(_listed(shared.value.add(text, found)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(base, SPAN_TYPE), pa.array(added, SPAN_TYPE)], ["id", "patterns", "added"])

    return texts.mapInArrow(run, f"id long, patterns {SPAN_LIST}, added {SPAN_LIST}").withColumn("id", id_or_null())


def redact(text: str, found: dict[str, list[Span]]) -> str:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""
    out, done = [], 0
    for start, end, kind in sorted((a, b, kind) for kind, spans in found.items() for a, b in spans):
        if start >= done:
            out += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def _joined(spans) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(spark, sf_dir: str) -> DataFrame:
    """Personal data in every row of `documents`: pattern matches per kind, their digest, and all spans."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = find_personal_data(docs, train_selector(docs))
    count = lambda kind: F.size(F.filter("patterns", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    place = lambda s: F.struct(F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("at"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))
    return found.select(
        F.col("id").alias("doc_id"),
        *map(count, KINDS),
        F.sha2(_joined("patterns"), 256).alias("base_sha256"),
        _joined(F.array_sort(F.transform(F.concat("patterns", "added"), place))).alias("spans"),
    )


def without_personal_data(spark, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind and n_chars brought up to date."""
    shared = spark.sparkContext.broadcast(train_selector(docs))

    def run(batches):
        for batch in batches:
            texts = []
            for text in batch.column("text").to_pylist():
                found = pattern_spans(text or "")
                added = shared.value.add(text or "", found)
                texts.append(None if text is None else redact(text, {kind: found[kind] + added[kind] for kind in KINDS}))
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    cleaned = docs.mapInArrow(run, docs.schema)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cleaned

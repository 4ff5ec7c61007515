"""Finding and masking secrets, in built-in functions only.

Fixed patterns catch the well-known shapes. Any other long token is judged by two character Markov models, one of random
strings and one of ordinary identifiers, and is a secret if it is far likelier under the first.
"""

import codecs
import math
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradmart.llm.expressions import constant_array, let, prefix_scan, text_or_empty

# The kinds of span, in the order in which those with the same start are listed.
SECRET_KINDS = ("assign", "access", "hex", "random")

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{16,}"
HEX_STRING_PATTERN = r"[0-9a-f]{24,}"
MIN_ASSIGNED_LENGTH = 6

_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+",
    "/_-",
)
_CLASS_BY_CHARACTER = {
    character: members for members in _CHARACTER_CLASSES for character in members
}
_TOKEN_CHARACTER_PATTERN = r"[\w+/-]"
_ASCII_SIZE = 128
_SPANS_SCHEMA = "array<struct<start: int, precedence: int, end: int, kind: string>>"


@dataclass(frozen=True)
class RandomnessModel:
    """For each pair of ASCII codes, the log of how much likelier that step is in a random string than in an identifier.

    A token of at least ``min_length`` characters, not all digits, is a secret if its steps add up to over
    ``threshold``.
    """

    log_ratios: tuple[float, ...]
    min_length: int = 16
    threshold: float = 10.0

    def log_likelihood_ratio(self, token: Column) -> Column:
        """The evidence, in nats, that an ASCII token is random."""
        ratios = constant_array(self.log_ratios, "double")
        return F.aggregate(
            _bigram_codes(token),
            F.lit(0.0),
            lambda total, step: total + F.get(ratios, step),
        )

    def spans(self, text: Column) -> Column:
        """The tokens of a text that the model takes for secrets."""

        def is_random(token: Column) -> Column:
            return token.rlike("[A-Za-z]") & (
                self.log_likelihood_ratio(token) > self.threshold
            )

        long_token = f"(?<!{_TOKEN_CHARACTER_PATTERN}){_TOKEN_CHARACTER_PATTERN}{{{self.min_length},}}+={{0,2}}"
        return _match_spans(text, "random", long_token, accept=is_random)


def labelled_tokens(documents: DataFrame, max_documents: int = 500) -> DataFrame:
    """Training samples, ``token`` and ``is_random``, for a corpus that comes without labelled secrets.

    They are made from up to ``max_documents`` documents, chosen by hash. Ordinary samples are the words, and pairs of
    them in the usual styles of identifiers. Random ones are digests of those pairs in the usual encodings of keys.
    """
    drawn = documents.select(F.xxhash64("doc_id", "text").alias("draw"), "text")
    chosen = drawn.select("draw").distinct().orderBy("draw").limit(max_documents)
    texts = drawn.join(F.broadcast(chosen), "draw").dropDuplicates(["draw"])
    words = texts.select(
        F.regexp_extract_all("text", F.lit(r"\b[A-Za-z]+\b"), 0).alias("words")
    )
    neighbours = F.arrays_zip("words", F.slice("words", 2, F.size("words")))
    pairs = words.select(F.inline(neighbours).alias("a", "b")).filter("b IS NOT NULL")

    a = F.col("a")
    b = F.col("b")
    draw = F.xxhash64("a", "b")
    number = F.pmod(F.hash(a, b), F.lit(2100)).cast("string")
    identifiers = [
        a,
        F.upper(a),
        F.concat(F.lower(a), F.initcap(b)),
        F.concat(F.initcap(a), F.initcap(b)),
        F.lower(F.concat_ws("_", a, b)),
        F.upper(F.concat_ws("_", a, b)),
        F.concat_ws("-", a, b, number),
        F.concat(a, F.lit("/"), b, number),
    ]
    digest = F.md5(F.concat_ws(" ", a, b))
    base64 = F.base64(F.unhex(digest))
    base36 = F.conv(F.substring(digest, 1, 15), 16, 36)
    keys = [digest, base64, F.translate(base64, "+/", "-_"), base36, F.lower(base36)]

    def one_of(styles: list[Column], is_random: bool) -> Column:
        style = (F.pmod(draw, F.lit(len(styles))) + 1).cast("int")
        return F.struct(
            F.elt(style, *styles).alias("token"), F.lit(is_random).alias("is_random")
        )

    return pairs.select(
        F.inline(F.array(one_of(identifiers, False), one_of(keys, True)))
    )


def fit_randomness_model(
    samples: DataFrame, class_share: float = 0.3
) -> RandomnessModel:
    """Train both Markov models from ``token`` and ``is_random``. Only the counts of character pairs are collected.

    ``class_share`` of each probability comes from steps between classes of characters, such as digit to capital, so an
    identifier in an unfamiliar language is not mistaken for noise. Without samples of both kinds nothing is flagged.
    """
    ascii_samples = samples.filter(
        F.col("is_random").isNotNull() & F.col("token").rlike(r"\A\p{ASCII}+\z")
    )
    steps = ascii_samples.select(
        "is_random", F.explode(_bigram_codes(F.col("token"))).alias("step")
    )
    counts = {True: Counter(), False: Counter()}
    for is_random, step, count in steps.groupBy("is_random", "step").count().collect():
        before, after = map(chr, divmod(step, _ASCII_SIZE))
        if before in _CLASS_BY_CHARACTER and after in _CLASS_BY_CHARACTER:
            counts[is_random][before, after] = count

    ratios = [0.0] * _ASCII_SIZE**2
    if all(counts.values()):
        random, ordinary = (
            _transition_probabilities(counts[label], class_share)
            for label in (True, False)
        )
        for before, after in random:
            ratios[ord(before) * _ASCII_SIZE + ord(after)] = math.log(
                random[before, after] / ordinary[before, after]
            )
    return RandomnessModel(tuple(round(ratio, 3) for ratio in ratios))


def secret_spans(
    text: Column | str, model: RandomnessModel, values_only: bool = False
) -> Column:
    """The ``kind``, ``start`` and ``end`` of each secret, in code points from 0 with the end exclusive, by start.

    The span of an assignment runs from its keyword to the end of its value; with ``values_only`` it is just the value.
    Spans of different kinds may overlap, so an assigned value that looks like a real key is listed as ``random`` too.
    A null text has none.
    """

    def is_long(value: Column) -> Column:
        return F.length(value) >= MIN_ASSIGNED_LENGTH

    text = text_or_empty(text)
    by_kind = [
        _match_spans(
            text,
            "assign",
            ASSIGNMENT_PATTERN,
            group=2,
            accept=is_long,
            group_only=values_only,
        ),
        _match_spans(text, "access", ACCESS_KEY_PATTERN),
        _match_spans(text, "hex", HEX_STRING_PATTERN),
        model.spans(text),
    ]
    spans = F.sort_array(F.concat(*by_kind))
    return F.transform(
        spans,
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )


def scan_secrets(documents: DataFrame, model: RandomnessModel) -> DataFrame:
    """``doc_id`` and the ``spans`` of ``secret_spans`` for every row, repeated or not. Ids may be null."""
    # A generator keeps the optimizer from copying the scan into every expression that reads the spans.
    return documents.select(
        "doc_id", F.explode(F.array(secret_spans("text", model))).alias("spans")
    )


def redact_secrets(
    documents: DataFrame, model: RandomnessModel, mask: str = "[SECRET]"
) -> DataFrame:
    """The documents with each secret, or group of overlapping ones, replaced by ``mask``.

    An assignment keeps its keyword and loses its value. A null text stays null.
    """

    def masked(spans: Column) -> Column:
        reach = prefix_scan(F.transform(spans, lambda span: span.end), F.greatest)
        gap_starts = F.array_prepend(reach, 0)
        gap_ends = F.array_append(
            F.transform(spans, lambda span: span.start), F.length("text")
        )

        def between_spans(fixed_width: Column) -> Column:
            def gap(start: Column, end: Column) -> Column:
                encoded = F.substring(fixed_width, 4 * start + 1, 4 * (end - start))
                return F.when(
                    start <= end,
                    F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), encoded), "UTF-32"),
                )

            return F.array_join(F.zip_with(gap_starts, gap_ends, gap), mask)

        # In a fixed-width encoding a gap is cut out without reading all the text before it.
        return F.when(
            F.size(spans) > 0, let(F.encode("text", "UTF-32"), between_spans)
        ).otherwise(F.col("text"))

    redacted = F.struct("*").withField(
        "text", let(secret_spans("text", model, values_only=True), masked)
    )
    return documents.select(F.inline(F.array(redacted)))


def _match_spans(
    text: Column,
    kind: str,
    pattern: str,
    group: int = 0,
    accept: Callable[[Column], Column] = F.isnotnull,
    group_only: bool = False,
) -> Column:
    """The spans of the leftmost matches whose ``group`` passes ``accept``, or of that group, which must end a match."""

    def located(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        strides = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        values = F.regexp_extract_all(text, F.lit(pattern), group) if group else matches
        spanned = values if group_only else matches
        lengths = F.zip_with(
            values, spanned, lambda value, part: F.when(accept(value), F.length(part))
        )
        spans = F.zip_with(lengths, prefix_scan(strides, lambda a, b: a + b), span_of)
        found = F.exists(values, lambda value: accept(value))
        return F.when(
            (F.size(matches) > 0) & found,
            F.filter(spans, lambda span: span.isNotNull()).cast(_SPANS_SCHEMA),
        )

    def span_of(length: Column, end: Column) -> Column:
        return F.when(
            length.isNotNull(),
            F.struct(end - length, F.lit(SECRET_KINDS.index(kind)), end, F.lit(kind)),
        )

    return F.coalesce(
        let(F.regexp_extract_all(text, F.lit(pattern), 0), located),
        F.array().cast(_SPANS_SCHEMA),
    )


def _bigram_codes(token: Column) -> Column:
    """A number for each pair of neighbouring characters."""

    def numbered(codes: Column) -> Column:
        return F.transform(
            F.slice(codes, 2, F.size(codes)),
            lambda code, before: codes[before] * _ASCII_SIZE + code,
        )

    return let(
        F.transform(F.split(token, ""), lambda character: F.ascii(character)), numbered
    )


def _transition_probabilities(
    counts: Counter, class_share: float
) -> dict[tuple[str, str], float]:
    """The probability of each character after each other one."""
    from_character = Counter()
    from_class = Counter()
    between_classes = Counter()
    for (before, after), count in counts.items():
        from_character[before] += count
        from_class[_CLASS_BY_CHARACTER[before]] += count
        between_classes[
            _CLASS_BY_CHARACTER[before], _CLASS_BY_CHARACTER[after]
        ] += count

    def probability(before: str, after: str) -> float:
        source = _CLASS_BY_CHARACTER[before]
        target = _CLASS_BY_CHARACTER[after]
        by_class = (
            (between_classes[source, target] + 1)
            / (from_class[source] + len(_CHARACTER_CLASSES))
            / len(target)
        )
        by_character = (counts[before, after] + len(_CLASS_BY_CHARACTER) * by_class) / (
            from_character[before] + len(_CLASS_BY_CHARACTER)
        )
        return class_share * by_class + (1 - class_share) * by_character

    return {
        (before, after): probability(before, after)
        for before in _CLASS_BY_CHARACTER
        for after in _CLASS_BY_CHARACTER
    }

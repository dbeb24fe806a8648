"""PII candidate generation in SQL: regex patterns that match candidate spans, and the features used to score them.

Every quantifier in these patterns is bounded or possessive, and a pattern that begins with a repeated character class
only matches at the start of a run of those characters. This keeps time linear and stack usage constant on any input.
"""

from coinstrata.llm.array_expressions import between, encode_fixed_width, let, matches

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "ssn", "iban", "secret", "birthdate", "address", "name")

# Matches of these patterns that pass their kind's validation check are PII regardless of context.
_BASE_PATTERNS = (
    (
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    ("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    ("card", r"[0-9](?:[ -]?+[0-9])++"),
    ("phone", r"\+[0-9][ ().0-9-]+[0-9]"),
)

# These patterns are tuned for recall only. Their spans may overlap each other and the base spans.
_CANDIDATE_PATTERNS = (
    (
        "email",
        r"(?<![\p{L}0-9._%+-])[\p{L}0-9._%+-]++(?:@| @ | ?[\[(]at[\])] ?)"
        r"[\p{L}0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\p{L}0-9-]++)++",
    ),
    ("ip", r"(?<![0-9.])(?:[0-9]{1,3}(?:\.|\[\.\])){3}[0-9]{1,3}(?![0-9])"),
    ("ip", r"(?<![\w:])(?:\p{XDigit}{0,4}:){2,7}\p{XDigit}{1,4}(?![\w:])"),
    (
        "card",
        r"(?<!\w)(?:[0-9]{13,19}|[0-9]{4}([ .-])[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{4} [0-9]{6} [0-9]{5})(?!\w)",
    ),
    (
        "phone",
        r"(?<![\w+])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\) ?|[0-9]{3}[ .-])[0-9]{3,4}[ .-][0-9]{4}(?!\w)",
    ),
    (
        "phone",
        r"(?<![\w+.-])\+?(?:[0-9]{1,5}(?:[ ./-][0-9]{1,8}){1,5}|[0-9]{7,15})(?!\w)",
    ),
    ("ssn", r"(?<![\w-])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![\w-])"),
    (
        "iban",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    ),
    ("secret", r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[\w+/-]{16,}+={0,2}"),
    (
        "birthdate",
        r"(?<![\w./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})(?!\w)",
    ),
    (
        "address",
        r"(?<!\w)[0-9]{1,5} (?:\p{Lu}\p{Ll}{1,20} ){1,3}(?:Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Way)\b",
    ),
    (
        "name",
        r"\p{Lu}(?<!\p{L}.)\p{Ll}{1,20}+(?<!Dear|Mr|Mrs|Ms|Dr|Herr|Frau) \p{Lu}\p{Ll}{1,20}+(?!\p{L})",
    ),
)

# Context keywords that indicate each kind, in English, German, French and Spanish.
_CONTEXT_KEYWORDS = {
    "email": "e-?mail|mail|contact|write to|courriel|correo",
    "ip": "ip|ipv6|host|client|address|login from",
    "card": "card|visa|mastercard|amex|kreditkarte|carte|tarjeta",
    "phone": "phone|tel|call|mobile|cell|fax|whatsapp|telefon|téléphone|teléfono",
    "ssn": "ssn|social security|taxpayer",
    "iban": "iban|account|transfer|konto|compte|cuenta",
    "secret": "token|secret|key|apikey|password|passwd|bearer|passwort|contraseña",
    "birthdate": "born|birth|birthday|dob|geboren|naissance|nacimiento",
    "address": "lives?|living|home|address|ship to|resides",
    "name": "mr|mrs|ms|dr|dear|name|patient|sincerely|regards|herr|frau|monsieur|madame|señora?",
}
# Keywords that precede a non-PII number or code, and units that follow one.
_NEGATIVE_KEYWORDS = "order|invoice|isbn|sku|serial|tracking|ticket|version|build|commit|sha|md5|checksum|total|page|ref"
_UNITS_PATTERN = (
    r"^ ?(?:(?:km|kg|ms|bytes|usd|eur|dollars|euros|points|views)\b|[%€](?![%€]))"
)
_CONTEXT_CHARS = 32

_DIGITS = "regexp_replace(span.value, '[^0-9]', '')"
_LUHN_SUM = (
    f"aggregate(transform(split(reverse({_DIGITS}), ''), (d, i) -> int(d) * (1 + i % 2)), 0,"
    " (n, d) -> n + d - if(d > 9, 9, 0))"
)
_IBAN_REMAINDER = (
    "aggregate(split(replace(concat(substring(span.value, 5), left(span.value, 4)), ' '), ''), 0,"
    " (n, c) -> (n * if(c > '9', 100, 10) + int(conv(c, 36, 10))) % 97)"
)
_VALIDATION_CHECKS = {
    "ip": "forall(split(span.value, '[^0-9]+'), part -> coalesce(try_cast(part AS int) <= 255, false))",
    "card": f"if(length({_DIGITS}) BETWEEN 12 AND 19, {_LUHN_SUM} % 10 = 0, false)",
    "phone": f"length({_DIGITS}) BETWEEN 9 AND 15",
    "iban": f"{_IBAN_REMAINDER} = 1",
}


def _build_case_by_kind(conditions: dict[str, str]) -> str:
    branches = " ".join(
        f"WHEN '{kind}' THEN {condition}" for kind, condition in conditions.items()
    )
    return f"CASE span.kind {branches} ELSE true END"


def _has_context_keyword(
    context_field: str, keywords: str, suffix: str = r"(?!\p{L})"
) -> str:
    return rf"span.{context_field} RLIKE r'(?iu)(?<!\p{{L}})(?:{keywords}){suffix}'"


def _count(characters: str) -> str:
    return f"regexp_count(span.value, r'[{characters}]')"


_ADJACENT_KEYWORD_SUFFIX = r"(?: (?:is|on|at|number|no))*\W{1,4}$"
_FEATURES = (
    *(f"span.kind = '{kind}'" for kind in KINDS),
    _build_case_by_kind(_VALIDATION_CHECKS),
    "length(span.value)",
    *map(
        _count,
        ("0-9", r"\p{L}", r"\p{Lu}", "G-Zg-z", " ", ".", "-", ":", "/", "(", "_"),
    ),
    "size(array_distinct(split(span.value, '')))",
    "startswith(span.value, '+')",
    "startswith(span.value, '0')",
    "contains(span.value, '::')",
    r"span.value RLIKE r'\p{L}{2}$'",
    "span.value RLIKE '^(?:AKIA|gh[opsu]_|sk[_-]|xox[abp]-|AIza)'",
    _build_case_by_kind(
        {
            kind: _has_context_keyword("before", keywords)
            for kind, keywords in _CONTEXT_KEYWORDS.items()
        }
    ),
    _build_case_by_kind(
        {
            kind: _has_context_keyword("before", keywords, _ADJACENT_KEYWORD_SUFFIX)
            for kind, keywords in _CONTEXT_KEYWORDS.items()
        }
    ),
    _has_context_keyword("before", _NEGATIVE_KEYWORDS, _ADJACENT_KEYWORD_SUFFIX),
    r"span.before RLIKE r'[:=] ?[\x22\x27]?$'",
    f"span.after RLIKE r'(?i){_UNITS_PATTERN}'",
)
FEATURE_COUNT = len(_FEATURES)


def build_base_spans_sql(text_column: str) -> str:
    """Build SQL for the rule-based spans in ``text_column``, with ``kind``, ``start``, ``end`` and ``value``."""
    return f"filter({_build_matches_sql(text_column, _BASE_PATTERNS)}, span -> {_build_case_by_kind(_VALIDATION_CHECKS)})"


def build_candidates_sql(text_column: str) -> str:
    """Build SQL for all candidate spans in ``text_column``, with ``kind``, ``start``, ``end`` and ``features``."""
    left_context = between(
        "wide", f"greatest(span.start - {_CONTEXT_CHARS}, 0)", "span.start"
    )
    right_context = between("wide", "span.end", f"span.end + {_CONTEXT_CHARS}")
    span_fields = "'kind', span.kind, 'start', span.start, 'end', span.end"
    text_fields = (
        f"'value', span.value, 'before', {left_context}, 'after', {right_context}"
    )
    spans_with_context = (
        f"transform(proposed, span -> named_struct({span_fields}, {text_fields}))"
    )
    features = ", ".join(f"int({feature})" for feature in _FEATURES)
    return let(
        f"transform({spans_with_context}, span -> named_struct({span_fields}, 'features', array({features})))",
        proposed=f"array_distinct({_build_matches_sql(text_column, _CANDIDATE_PATTERNS)})",
        wide=f"if(size(proposed) > 0, {encode_fixed_width(text_column)}, NULL)",
    )


def _build_matches_sql(text_column: str, patterns: tuple[tuple[str, str], ...]) -> str:
    """Build SQL for the matches of all patterns. A prefilter skips texts that lack characters a pattern requires."""
    prefilters = {
        "email": " OR ".join(
            f"contains({text_column}, '{marker}')" for marker in ("@", "at]", "at)")
        ),
        "name": "true",
    }
    matches_by_prefilter: dict[str, list[str]] = {}
    for kind, pattern in patterns:
        span_struct = f"named_struct('kind', '{kind}', 'start', m.start, 'end', m.end, 'value', m.value)"
        prefilter = prefilters.get(kind, f"{text_column} RLIKE '[0-9]'")
        matches_by_prefilter.setdefault(prefilter, []).append(
            f"transform({matches(text_column, pattern)}, m -> {span_struct})"
        )
    guarded_matches = (
        f"if({prefilter}, concat({', '.join(match_exprs)}), array())"
        for prefilter, match_exprs in matches_by_prefilter.items()
    )
    return f"concat({', '.join(guarded_matches)})"

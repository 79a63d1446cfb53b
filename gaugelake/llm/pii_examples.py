"""Synthetic labelled training examples for an unannotated corpus.

Fake PII and similar-looking non-PII values are inserted between words of real text, so the labels
are known by construction. None of the generated values come from real people.
"""

import random
import string
from collections.abc import Iterator
from itertools import cycle, islice

from gaugelake.llm.pii_candidates import (
    NON_PII_KEYWORDS,
    Span,
    iban_remainder,
    luhn_remainder,
)

# In a template, each of these placeholders expands to one random character, and `~` to a short word.
_ALPHABETS = {
    "#": string.digits,
    "!": "123456789",
    "?": "012",
    "^": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
    "&": string.ascii_uppercase + string.digits,
}
# `%` expands to an integer from 0 to 255.
PII_FORMATS = {
    "email": (
        "~@~.com",
        "~.##@~#.~.org",
        "~é@~ü.de",
        "~ [at] ~ [dot] net",
        "~(at)~.org",
        "~ at ~ dot com",
    ),
    "ip": (
        "%.%.%.%",
        "10.%.%.%",
        "%.%.%.%",
        "2^^^:^^^::^^^^:^",
        "2^^^:^^^:^^^^:^:^^^:^^^^:^^^:^^^^",
    ),
    "card": (
        "#" * 16,
        "#" * 16,
        "#### #### #### ####",
        "####-####-####-####",
        "3### ###### #####",
    ),
    "phone": (
        "+! (###) ###-####",
        "+!# ## #### ####",
        "+!# ! ## ## ## ##",
        "+!##########",
        "(!##) ###-####",
        "!##-###-####",
        "!##.###.####",
        "0!# ########",
    ),
    "iban": ("DE" + "#" * 20, "FR" + "#" * 25, "ES" + "#" * 22, "GB##&&&&" + "#" * 14),
    "ssn": ("!##-##-####",),
    "secret": (
        "^" * 32,
        "^" * 40,
        "^" * 64,
        "~_" + "*" * 30,
        "&" * 20,
        "*" * 42 + "==",
        "*" * 12,
        "~~##",
    ),
}
CONTEXT_PREFIXES = {
    "email": ("mail ", "contact: ", "email "),
    "ip": ("host ", "server ", "client IP: "),
    "card": ("card ", "credit card number: ", "Visa "),
    "phone": ("call ", "Tel. ", "phone: ", "fax "),
    "iban": ("IBAN ", "account: "),
    "ssn": ("SSN ", "social security number "),
    "secret": (
        'token = "',
        'token = "',
        "api_key=",
        "secret: '",
        "password: ",
        "Bearer ",
    ),
}
# Negative examples: values that are never PII, and ambiguous values that are not PII after a non-PII keyword.
NON_PII_FORMATS = (
    "20?#-0!-?!",
    "?!.0!.19##",
    "20?#-0!-?! 1#:?#:?#",
    "1###-20##",
    "! ### ###",
    "!#.###.###",
    "!######.##",
    "!#######",
    "1#########",
    "!# !# !# !# !# !# !# !#",
    "!## !# !## ! !##",
    "19## 19## 20##",
    "!.## !.## !.## !.##",
    "!.###############",
    "978-#-###-#####-#",
    "!.#.!###.!##",
    "1.3.6.1.#.!.%",
    "^^^^^^^^-^^^^-4^^^-^^^^-^^^^^^^^^^^^",
    "~: ~~~",
    "~ = ~~",
    "https://~.org/~/20##/~-~-~",
    "~ @~",
    "~@~",
)
AMBIGUOUS_FORMATS = (
    "#" * 16,
    "#" * 13,
    "!##-###-####",
    "!.#.#.%",
    "^" * 32,
    "^" * 40,
    "&" * 20,
)

_ENDINGS = ("", "", "", "", ",", ".", "!", ";", "*")


def generate_synthetic_examples(
    contexts: list[str], count: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield `count` texts with their ground-truth spans, cycling through `contexts` for surrounding words."""
    rng = random.Random(seed)
    for context in islice(cycle(contexts or [""]), count):
        words = [word for word in context.split() if word.rstrip(".,").isalpha()]
        insert_index = rng.randint(0, len(words))
        text = "".join(f"{word} " for word in words[:insert_index][-6:])
        spans = []
        # Sometimes insert adjacent values so the model learns the boundary between them.
        for _ in range(rng.choice((1, 1, 2))):
            kind, prefix, value = _generate_value(rng)
            start = len(text) + len(prefix)
            spans += [Span(kind, start, start + len(value))] if kind else []
            closing_quote = prefix[-1] if prefix.endswith(("'", '"')) else ""
            text += f"{prefix}{value}{closing_quote}{rng.choice(_ENDINGS)} "
        yield text + " ".join(words[insert_index:][:2]), spans


def _generate_value(rng: random.Random) -> tuple[str | None, str, str]:
    """Return a random (kind, context prefix, value) tuple. The kind is None for non-PII values."""
    random_value = rng.random()
    if random_value < 0.3:
        return None, "", _fill_template(rng.choice(NON_PII_FORMATS), rng)
    if random_value < 0.42:
        prefix = rng.choice(sorted(NON_PII_KEYWORDS)) + rng.choice(
            (" ", ": ", " no. ", " number ")
        )
        return None, prefix, _fill_template(rng.choice(AMBIGUOUS_FORMATS), rng)
    kind, template = rng.choice(
        [
            (kind, template)
            for kind, templates in PII_FORMATS.items()
            for template in templates
        ]
    )
    value = _fill_template(template, rng)
    # Only fix the Luhn check digit half the time: a mistyped card number is as sensitive as a valid one.
    if kind == "card" and rng.random() < 0.5:
        value = value[:-1] + str(
            -luhn_remainder("".join(filter(str.isdigit, value[:-1])) + "0") % 10
        )
    if kind == "iban":
        value = f"{value[:2]}{98 - iban_remainder(value[:2] + '00' + value[4:]):02d}{value[4:]}"
        value = rng.choice(("", " ")).join(
            value[i : i + 4] for i in range(0, len(value), 4)
        )
    needs_prefix = kind == "secret" and len(value) < 20
    return (
        kind,
        (
            rng.choice(CONTEXT_PREFIXES[kind])
            if needs_prefix or rng.random() < 0.45
            else ""
        ),
        value,
    )


def _fill_template(template: str, rng: random.Random) -> str:
    def expand_placeholder(char: str) -> str:
        if char == "~":
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        return (
            str(rng.randint(0, 255))
            if char == "%"
            else rng.choice(_ALPHABETS.get(char, char))
        )

    return "".join(map(expand_placeholder, template))

"""Generate synthetic training examples from templates, so PII can be tagged without a hand-annotated corpus.

All words, names, numbers and secrets are random. The CRF sees only cue words and token shapes, so it learns which
contexts introduce PII, which look-alikes are not PII, and that repeated mentions share a label.
"""

from __future__ import annotations

import random
import string
from collections.abc import Iterator
from itertools import accumulate

from starcast.llm.pii_features import CUES
from starcast.llm.pii_patterns import Span

LabeledFragment = tuple[str, str | None]

# Context templates for each PII kind. A placeholder names a cue group, a filler type, or the PII value itself.
PII_TEMPLATES = {
    "name": (
        "{title}. {value}",
        "{title} {value}",
        "{greeting} {value},",
        "{greeting} {title}. {value},",
        "{closing},\n{value}.",
        "{role}: {value}",
        "{role} {copula} {value}",
    ),
    "secret": (
        '{secret} = "{value}"',
        "{secret} = '{value}'",
        '"{secret}": "{value}"',
        "{secret}={value}",
        "{secret}: {value}",
        "{secret} {value}",
        "{secret} {copula} {value}",
    ),
    "account": (
        "{account} {value}",
        "{account}: {value}",
        "{account} {number} {value}",
        "{account} {number}: {value}",
    ),
    "local_phone": (
        "{phone} {value}",
        "{phone}: {value}",
        "{phone}. {value}",
        "{phone} {number} {value}",
    ),
    "address": ("{value}", "{word} {value}"),
}

# Non-PII text that resembles PII or contains a cue word.
HARD_NEGATIVE_TEMPLATES = (
    "{cue} {word}",
    "{cue} {word} {Word}",
    "{cue}, {word}",
    "{cue} {copula} {word}",
    "{word} {role}. {Word}",
    "{word} {secret}. {Word}",
    "{word} {street}. {Word}",
    "{word} {copula} {Word}",
    "{word} {copula}. {Word}",
    "{word} {copula} {count}",
    "{word} {number} {count}",
    "{word} {Word} {Word}",
    "{word}: {Word}",
    '{word} = "{word}"',
    "{word} {code}",
    "{count}",
    "{count} {Word} {word}",
    "{count}-{count}",
    "({count})",
    "{count}.{count}.",
    "{WORD} {WORD}-{WORD} {count}.{count}",
    "{count}.{count}.{count}.{count}",
    "{word}.{count}@{word}{count}.{word}.{word}",
)


def generate_synthetic_examples(
    n_examples: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield synthetic texts with their PII spans."""
    generator = _ExampleGenerator(seed)
    for _ in range(n_examples):
        fragments = generator.document()
        ends = accumulate(len(text) for text, _ in fragments)
        spans = [
            Span(kind, end - len(text), end)
            for (text, kind), end in zip(fragments, ends)
            if kind
        ]
        yield "".join(text for text, _ in fragments), spans


class _ExampleGenerator(random.Random):
    def document(self) -> list[LabeledFragment]:
        phrases = [[(word, None)] for word in self.prose()]
        inserts = [
            self.fill(self.choice(HARD_NEGATIVE_TEMPLATES))
            for _ in range(self.randint(0, 5))
        ]
        for kind in self.choices(
            list(PII_TEMPLATES), weights=(4, 2, 1.5, 1, 1), k=self.randint(0, 3)
        ):
            value = self.value(kind)
            inserts.append(self.fill(self.choice(PII_TEMPLATES[kind]), (value, kind)))
            if kind != "address":
                inserts += [
                    [(self.mention(value, kind), kind)]
                    for _ in range(self.choice((0, 0, 1, 1, 2, 5)))
                ]
        if self.random() < 0.15:
            inserts.append([(self.draw(string.digits, 15, 19), "account")])
        positions = sorted(
            (self.randint(0, len(phrases)) for _ in inserts), reverse=True
        )
        for position, insert in zip(positions, self.sample(inserts, len(inserts))):
            phrases.insert(position, insert)
        return [fragment for phrase in phrases for fragment in (*phrase, (" ", None))]

    def prose(self) -> list[str]:
        cases = self.choices(
            ("word", "Word", "WORD"), weights=(20, 1, 1), k=self.choice((3, 8, 30))
        )
        vocabulary = [self.filler(case) for case in cases]
        words = []
        for _ in range(self.randint(1, 10)):
            first, *rest = self.choices(vocabulary, k=self.randint(1, 10))
            words += [
                first[0].upper() + first[1:],
                *(word + "," * (self.random() < 0.08) for word in rest),
            ]
            words[-1] += self.choice(".....!?")
        suffix = self.choice(string.punctuation) * self.randint(1, 3)
        styles = (
            str,
            str.upper,
            str.capitalize,
            lambda word: word + suffix,
            lambda word: word.upper() + suffix,
        )
        return list(map(self.choices(styles, weights=(16, 1, 1, 1, 1))[0], words))

    def fill(
        self, template: str, value: LabeledFragment = ("", None)
    ) -> list[LabeledFragment]:
        fragments = []
        for literal, field, _, _ in string.Formatter().parse(template):
            fragments.append((literal, None))
            if field:
                fragments.append(
                    value if field == "value" else (self.filler(field), None)
                )
        return fragments

    def filler(self, field: str) -> str:
        if field == "cue" or field in CUES:
            return self.choice(
                CUES[field if field in CUES else self.choice(list(CUES))].split()
            )
        if field == "count":
            return self.draw(string.digits, 1, self.choice((2, 4, 4, 13)))
        if field == "code":
            return self.value("secret")
        return {"word": str, "Word": str.capitalize, "WORD": str.upper}[field](
            self.word()
        )

    def value(self, kind: str) -> str:
        if kind == "name":
            return " ".join(
                self.word(2).capitalize()
                for _ in range(self.choice((1, 1, 2, 2, 2, 3)))
            )
        if kind == "secret":
            letters = self.choice(
                (
                    "abcdef",
                    string.ascii_letters,
                    string.ascii_lowercase,
                    string.ascii_uppercase,
                )
            )
            body = self.draw(letters + string.digits, 5, self.choice((12, 40)))
            return body + self.choice(letters) + self.digits("#")
        if kind == "account":
            country_code = self.draw(string.ascii_uppercase, 2, 2)
            patterns = (
                "###-##-####",
                "#" * self.randint(7, 14),
                country_code + "#" * self.randint(7, 22),
            )
            return self.digits(self.choice(patterns))
        if kind == "local_phone":
            return self.digits(
                self.choice(
                    (
                        "###-####",
                        "###-###-####",
                        "#### ######",
                        "## ## ## ## ##",
                        "#" * 10,
                    )
                )
            )
        house_number = self.draw(string.digits, 1, 4)
        name = self.word(2).capitalize()
        suffix = self.filler("street")
        prefix = self.filler("street_first")
        addresses = f"{house_number} {name} {suffix}", f"{name} {suffix} {house_number}"
        return self.choice(
            (
                *addresses,
                f"{house_number} {prefix} {name}",
                f"{prefix} {name} {house_number}",
            )
        )

    def mention(self, value: str, kind: str) -> str:
        if kind != "name":
            return value
        return self.choices(
            (value, self.choice(value.split()), value.split()[-1].upper()),
            weights=(2, 6, 1),
        )[0]

    def digits(self, pattern: str) -> str:
        return "".join(
            self.choice(string.digits) if char == "#" else char for char in pattern
        )

    def word(self, min_length: int = 1) -> str:
        return self.draw(string.ascii_lowercase, min_length, 10)

    def draw(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(self.choices(alphabet, k=self.randint(min_length, max_length)))

"""Synthetic labelled findings to bootstrap the secret scanner until reviewed findings are available.

All values are randomly generated from the formats below; none is a real credential.
"""

import random
import string
import uuid
from collections.abc import Iterator, Sequence

from tallyworks.llm.secret_features import Finding, find_candidates

# Vocabulary for generated identifiers and placeholders.
CODE_WORDS = """
    access account change client config default dummy environ example factory fake handler here
    insert manager none null options password placeholder provider redacted replace request
    required sample secret service session settings string test token user value your
""".split()
# Variable names that typically hold credentials.
_SECRET_NAMES = """
    access_key access_token api_key apiKey auth auth_token client_secret credentials db_password
    passphrase passwd password private_key pwd secret secret_key token
""".split()
# Variable names whose values look random but are not secret.
_NON_SECRET_NAMES = """
    build checksum commit digest etag fingerprint hash id integrity md5 order request_id revision
    sha1 sha256 trace_id uuid version
""".split()
# Published API key formats, as (prefix, alphabet, length after the prefix).
_KEY_FORMATS = (
    ("AIza", string.ascii_letters + string.digits + "_-", 35),
    ("AKIA", string.ascii_uppercase + "234567", 16),
    ("ghp_", string.ascii_letters + string.digits, 36),
    ("sk_live_", string.ascii_letters + string.digits, 24),
    ("xoxb-", string.ascii_letters + string.digits + "-", 48),
)
_ASSIGNMENT_TEMPLATES = ('{} = "{}"', "{} = '{}'", "{}={}", "{}: {}", '"{}": "{}",')
_NEUTRAL_PATHS = ("", "", "crawl", "notes.txt", "src/main.py", "web/page.html")
_SECRET_PATHS = (".env", "config/production.yml", "deploy/settings.py")
_NON_SECRET_PATHS = (
    "README.md",
    "docs/example.md",
    "package-lock.json",
    "tests/fixtures.py",
)
_HEX_ALPHABET = "0123456789abcdef"
_BASE64_ALPHABET = string.ascii_letters + string.digits + "+/"


def generate_synthetic_findings(
    prose_words: Sequence[str], num_texts: int = 6000, seed: int = 0
) -> Iterator[tuple[Finding, bool]]:
    """Yield ``(finding, is_secret)`` from generated prose containing secrets or false positives."""
    rng = random.Random(seed)
    words = list(prose_words) or CODE_WORDS
    for i in range(num_texts):
        is_secret = i % 2 == 0
        snippet = (
            _generate_secret(rng) if is_secret else _generate_false_positive(rng, words)
        )
        before, after = (
            " ".join(rng.choices(words, k=rng.randint(0, 4))) for _ in range(2)
        )
        text = f"{before} {snippet} {after}"
        path = rng.choice(
            _NEUTRAL_PATHS * 3 + (_SECRET_PATHS if is_secret else _NON_SECRET_PATHS) * 2
        )
        path = (
            rng.choice(_SECRET_PATHS + _NON_SECRET_PATHS)
            if rng.random() < 0.15
            else path
        )
        for *_, finding in find_candidates(
            text.upper() if rng.random() < 0.08 else text, path
        ):
            yield finding, is_secret


def _random_string(rng: random.Random, alphabet: str, *lengths: int) -> str:
    return "".join(rng.choices(alphabet, k=rng.choice(lengths)))


def _generate_secret(rng: random.Random) -> str:
    prefix, alphabet, length = rng.choice(_KEY_FORMATS)
    service_key = prefix + _random_string(rng, alphabet, length)
    token = _random_string(
        rng,
        rng.choice((_HEX_ALPHABET, _BASE64_ALPHABET[:62], _BASE64_ALPHABET)),
        20,
        32,
        40,
        64,
    )
    password = _random_string(rng, _BASE64_ALPHABET[:62] + "!#$%*", *range(8, 25))
    jwt = ".".join(
        "eyJ" + _random_string(rng, _BASE64_ALPHABET[:62], 33, 60) for _ in range(3)
    )
    pem_body = "\n".join(
        _random_string(rng, _BASE64_ALPHABET, 64) for _ in range(rng.randint(1, 6))
    )
    value = rng.choice((token, token, token, password, service_key, _random_uuid(rng)))
    assignment = rng.choice(_ASSIGNMENT_TEMPLATES).format(
        rng.choice(_SECRET_NAMES), value
    )
    other_formats = (
        service_key,
        service_key,
        jwt,
        f"Authorization: Bearer {rng.choice((token, jwt))}",
        f"postgres://{rng.choice(CODE_WORDS)}:{password}@db.example.com/shop",
        _generate_pem_block(rng, pem_body),
    )
    return assignment if rng.random() < 0.6 else rng.choice(other_formats)


def _generate_false_positive(rng: random.Random, prose_words: Sequence[str]) -> str:
    words = rng.choices(
        rng.choice((CODE_WORDS, CODE_WORDS, prose_words)), k=rng.randint(1, 4)
    )
    camel = words[0] + "".join(map(str.title, words[1:]))
    snake = "_".join(words)
    placeholder = rng.choice(
        (
            camel,
            snake,
            snake.upper(),
            "-".join(words),
            ".".join(words),
            f"<{snake}>",
            f"{snake}()",
        )
        + (f"${{{snake.upper()}}}", rng.choice("xX*0") * rng.randint(6, 40))
    )
    identifier = rng.choice((camel, snake, "/".join(words), "-".join(words)))
    digest = rng.choice(
        (_random_string(rng, _HEX_ALPHABET, 16, 32, 40, 64), _random_uuid(rng))
    )
    return rng.choice(
        (
            rng.choice(_ASSIGNMENT_TEMPLATES).format(
                rng.choice(_SECRET_NAMES), placeholder
            ),
            rng.choice(_ASSIGNMENT_TEMPLATES).format(
                rng.choice(_SECRET_NAMES), placeholder
            ),
            rng.choice((*_ASSIGNMENT_TEMPLATES, "{} {}")).format(
                rng.choice(_NON_SECRET_NAMES), digest
            ),
            rng.choice(
                (
                    digest,
                    f"integrity sha512-{_random_string(rng, _BASE64_ALPHABET, 86)}==",
                )
            ),
            _random_string(rng, string.digits, *range(16, 25)),
            identifier + str(rng.randrange(2030)),
            rng.choice(
                (
                    f"postgres://user:{placeholder}@host",
                    _generate_pem_block(rng, placeholder),
                )
            ),
        )
    )


def _random_uuid(rng: random.Random) -> str:
    return str(uuid.UUID(int=rng.getrandbits(128), version=4))


def _generate_pem_block(rng: random.Random, body: str) -> str:
    label = rng.choice(("", "EC ", "OPENSSH ", "RSA ")) + "PRIVATE KEY"
    return f"-----BEGIN {label}-----\n{body}\n-----END {label}-----"

"""A stub parser command for dry runs of the parsing jobs without a model.

It reads `<s> tokens </s>` lines and prints a flat tree for each. Like real parsers it prints only a
warning for an empty or overlong sentence.
"""

import sys

MAX_TOKENS = 100


def parse_line(line: bytes) -> bytes:
    """Return a flat parse tree for one input line, or a warning if it is empty or too long."""
    tokens = line.rstrip(b"\n").removeprefix(b"<s>").removesuffix(b"</s>").split()
    if not 1 <= len(tokens) <= MAX_TOKENS:
        return b"warning: cannot parse a sentence of %d tokens" % len(tokens)
    escaped = (
        token.replace(b"(", b"-LRB-").replace(b")", b"-RRB-") for token in tokens
    )
    return b"(S1 (X %s))" % b" ".join(b"(T %s)" % token for token in escaped)


if __name__ == "__main__":
    sys.stdout.buffer.writelines(parse_line(line) + b"\n" for line in sys.stdin.buffer)

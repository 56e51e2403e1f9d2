r"""ChatML formatting, with escaping to prevent messages from injecting turn markers.

Every marker starts with ``<|``. Inside a message, this is escaped as ``<\|``, and sequences that already contain
backslashes get one more. All other text is unchanged, and the escaping is fully reversible.
"""

import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

from cardsentry.llm.template_compiler import Template

TEMPLATE_SOURCE = r"""
{%- for message in messages -%}
    {{ turn_start ~ message.role | escape_role ~ '\n' }}
    {%- if message.role == 'assistant' -%}
        {% generation %}{{ message.content | escape }}{% endgeneration %}
    {%- else -%}
        {{ message.content | escape }}
    {%- endif -%}
    {{ turn_end ~ '\n' }}
{%- endfor -%}
{%- if add_generation_prompt %}{{ turn_start ~ 'assistant\n' }}{% endif -%}
"""
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_MARKER_PATTERN = re.compile(r"<(?=\\*\|)")
_ESCAPED_MARKER_PATTERN = re.compile(r"<\\(?=\\*\|)")
_TURN_PATTERN = re.compile(
    rf"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)


def build_template(add_generation_prompt: bool = False) -> Template:
    """Build a ChatML template that marks assistant content as generated and optionally appends a generation prompt."""
    constants = {
        "turn_start": TURN_START,
        "turn_end": TURN_END,
        "add_generation_prompt": add_generation_prompt,
    }
    return Template(
        TEMPLATE_SOURCE, constants, {"escape": escape, "escape_role": quote}
    )


def escape(text: str) -> str:
    """Escape any sequence that could be parsed as a ChatML marker."""
    return _MARKER_PATTERN.sub(r"<\\", text)


def unescape(text: str) -> str:
    """Reverse ``escape`` to recover the original text."""
    return _ESCAPED_MARKER_PATTERN.sub("<", text)


def parse_turns(conversation: str) -> Iterator[tuple[str, str]]:
    """Parse a ChatML conversation into unescaped ``(role, text)`` pairs."""
    return (
        (unquote(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(conversation)
    )

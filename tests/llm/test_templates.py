"""Test template rendering, constant folding and validation."""

import pytest

from weirwatch.llm.template_compiler import Template
from weirwatch.llm.template_syntax import (
    Constant,
    Emit,
    Name,
    TemplateError,
    fold_constants,
    parse,
)

# Synthetic chat messages.
MESSAGES = [
    {"role": "user", "content": " hi "},
    {"role": "assistant", "content": "😀 yes"},
    {"role": "tool", "content": ""},
]


def wrap_in_message_loop(body: str) -> str:
    return "{% for m in messages %}" + body + "{% endfor %}"


@pytest.mark.parametrize(
    ("body", "expected"),
    [
        (
            "{{ m.role | capitalize }}:{{ m['content'] | trim }};",
            "User:hi;Assistant:😀 yes;Tool:;",
        ),
        ("{{ '<' + m.role | upper + '>' }}", "<USER><ASSISTANT><TOOL>"),
        (
            "{{ loop.index ~ '/' ~ loop.length }}{{ ',' if not loop.last }}",
            "1/3,2/3,3/3",
        ),
        ("{% if loop.first %}a{% elif m.content %}b{% else %}c{% endif %}", "abc"),
        ("{{ 1 + loop.index0 % 2 - -1 }}{{ m.role[-1] }}{{ m.absent }}", "2r3t2l"),
        (
            "{{ 'y' if m.role not in ['user', 'tool'] or loop.last and true else 'n' }}",
            "nyy",
        ),
        ("{{ m.content and m.content[0] or '-' }}", " 😀-"),
        (
            "{% for c in 'ab' %}{{ c }}{{ loop.index }}{% endfor %}{{ loop.index0 }}",
            "a1b20a1b21a1b22",
        ),
        ("{% set x = 1 %}{% if loop.last %}{% set x = 2 %}{% endif %}{{ x }}", "112"),
        (" a {#- it's gone -#} b {{- '}}' }}", " ab}}" * 3),
        ("{{ m.__class__ }}{{ loop.items }}", ""),
    ],
)
def test_rendering(body, expected):
    assert Template(wrap_in_message_loop(body)).render(MESSAGES).text == expected


def test_constants_are_folded_and_dead_branches_eliminated():
    source = "a{{ bos | upper ~ (1 + 2) }}{% if bos == 's' %}b{% else %}{{ x }}{% endif %}{{ y }}"
    assert fold_constants(parse(source), {"bos": "s"}) == [
        Emit(Constant("aS3b")),
        Emit(Name("y")),
    ]


def test_loop_variable_shadows_constant_with_same_name():
    template = Template(
        "{{ m }}" + wrap_in_message_loop("{{ m.role[0] }}") + "{{ m }}", {"m": "|"}
    )
    assert template.render(MESSAGES).text == "|uat|"


def test_nested_generation_blocks_do_not_duplicate_code_point_spans():
    inner_block = "{% generation %}{{ m.content }}{% endgeneration %}"
    output = Template(
        wrap_in_message_loop("[{% generation %}" + inner_block + "{% endgeneration %}]")
    ).render(MESSAGES)
    assert [output.text[start:end] for start, end in output.spans] == [" hi ", "😀 yes"]


def test_chunked_rendering_matches_full_rendering():
    template = Template(
        "{% set e = '.' %}<"
        + wrap_in_message_loop("{{ loop.index }}{{ e if loop.last }}")
        + ">"
    )
    chunks = [
        template.render([message], start_index, 3).text
        for start_index, message in enumerate(MESSAGES)
    ]
    assert "".join(chunks) == template.render(MESSAGES).text == "<123.>"


@pytest.mark.parametrize(
    "source",
    [
        "no loop",
        wrap_in_message_loop("") + wrap_in_message_loop(""),
        wrap_in_message_loop("{{ messages }}"),
        wrap_in_message_loop("{{ open('file') }}"),
        wrap_in_message_loop("{{ __builtins__ }}"),
        wrap_in_message_loop("{{ ''.__class__ }}"),
        wrap_in_message_loop("{{ m.role.upper() }}"),
        wrap_in_message_loop("{{ m.role | attr }}"),
        wrap_in_message_loop("{{ 'a' * 999 }}"),
        wrap_in_message_loop("{{ '%999d' % 1 }}"),
        wrap_in_message_loop("{% import x %}"),
        wrap_in_message_loop("{% if m %}"),
        wrap_in_message_loop("{{ m"),
        wrap_in_message_loop("{{ 'open }}"),
        wrap_in_message_loop("{{ [1, }}"),
        "{% for m in messages %}",
    ],
)
def test_rejects_malformed_or_unsupported_templates(source):
    with pytest.raises(TemplateError):
        Template(source)

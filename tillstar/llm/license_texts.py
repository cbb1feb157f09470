"""Long texts by which licences are recognised: file headers and full terms.

The full terms lie in the folder ``license_texts``, by SPDX identifier. Licences
that differ from one of them in a few passages are made from it here. Those
serve for comparison only and are no copies to license anything with.
"""

from __future__ import annotations

import re
from importlib.resources import files

_GNU_HEADER = """This {thing} is free software; you can redistribute it and/or modify it under the terms of the GNU {kind}
Public License as published by the Free Software Foundation; either version {version} of the License, or (at your
option) any later version. This {thing} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {kind} Public
License for more details. You should have received a copy of the GNU {kind} Public License along with this {thing}; """
_BY_MAIL = """if not, write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301
USA."""
_BY_WEB = "if not, see <https://www.gnu.org/licenses/>."
#: Headers that the licences ask for at the start of each file.
HEADERS = {
    "Apache-2.0": ["""Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""],
    "MPL-2.0": ["""This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""],
} | {
    f"{name}-{number}": [_GNU_HEADER.format(thing=thing, kind=kind, version=number.removesuffix(".0")) + end
                         for thing in things for end in (_BY_MAIL, _BY_WEB)]
    for name, number, kind, things in [
        ("GPL", "1.0", "General", ["program"]), ("GPL", "2.0", "General", ["program"]),
        ("GPL", "3.0", "General", ["program"]), ("AGPL", "3.0", "Affero General", ["program"]),
        ("LGPL", "2.0", "Library General", ["library"]), ("LGPL", "2.1", "Lesser General", ["library"]),
        ("LGPL", "3.0", "Lesser General", ["library", "program"])]
}
#: Where the terms end and advice on using them begins.
_ADVICE = re.compile(r"END OF TERMS AND CONDITIONS|Exhibit A - Source")

_AFFERO_PREAMBLE = """Developers that use our General Public Licenses protect your rights with two steps: (1) assert
copyright on the software, and (2) offer you this License which gives you legal permission to copy, distribute and/or
modify the software. A secondary benefit of defending all users' freedom is that improvements made in alternate versions
of the program, if they receive widespread use, become available for other developers to incorporate. Many developers of
free software are heartened and encouraged by the resulting cooperation. However, in the case of software used on network
servers, this result may fail to come about. The GNU General Public License permits making a modified version and letting
the public access it on a server without ever releasing its source code to the public. The GNU Affero General Public
License is designed specifically to ensure that, in such cases, the modified source code becomes available to the
community. It requires the operator of a network server to provide the source code of the modified version running there
to the users of that server. Therefore, public use of a modified version, on a publicly accessible server, gives the
public access to the source code of the modified version. """
_AFFERO_NETWORK = """13. Remote Network Interaction; Use with the GNU General Public License. Notwithstanding any other
provision of this License, if you modify the Program, your modified version must prominently offer all users interacting
with it remotely through a computer network (if your version supports such interaction) an opportunity to receive the
Corresponding Source of your version by providing access to the Corresponding Source from a network server at no charge,
through some standard or customary means of facilitating copying of software. """


def _between(text: str, start: str, end: str, new: str) -> str:
    """``text`` with ``new`` for what lies from ``start`` up to ``end``."""
    before, found, rest = text.partition(start)
    _, also, after = rest.partition(end)
    if not (found and also):
        raise ValueError(f"no passage from {start!r} to {end!r}")
    return before + new + end + after


def _affero(gpl: str) -> str:
    text = gpl.replace("GNU General Public", "GNU Affero General Public").replace("GNU GENERAL", "GNU AFFERO GENERAL")
    text = _between(text, "Developers that use the GNU GPL", "The precise terms and conditions", _AFFERO_PREAMBLE)
    return _between(text, "13. Use with the GNU Affero", "14. Revised Versions", _AFFERO_NETWORK)


def _creative_commons(by_sa: str, commercial: bool, adaptations: bool, alike: bool) -> str:
    """The Creative Commons licence with these permissions, from the text of Attribution-ShareAlike."""
    kind = "Attribution" + "-NonCommercial" * (not commercial) + "-NoDerivatives" * (not adaptations) + "-ShareAlike" * alike
    text = by_sa.replace("Attribution-ShareAlike", kind)
    if not alike:
        text = _between(text, "c. BY-SA Compatible License means", "d. Copyright and Similar", "")
        text = _between(text, "g. License Elements means", "h. Licensed Material", "")
        text = _between(text, "b. Additional offer from the Licensor", "c. No downstream", "")
        text = _between(text, "b. ShareAlike.", "Section 4 -- Sui", "")
        text = text.replace(", including for purposes of Section 3(b)", "")
    if not adaptations:
        text = _between(text, "b. Adapter's License means", "d. Copyright and Similar", "")
        text = text.replace("produce, reproduce, and Share Adapted Material", "produce and reproduce, but not Share, Adapted Material")
        text = text.replace("(including in modified form), ", "")
    if not commercial:
        text = text.replace("in whole or in part; and", "in whole or in part, for NonCommercial purposes only; and")
        text = text.replace("Adapted Material. 2. Exceptions", "Adapted Material for NonCommercial purposes only. 2. Exceptions")
        text = text.replace("k. Share means", """NonCommercial means not primarily intended for or directed towards
commercial advantage or monetary compensation. For purposes of this Public License, the exchange of the Licensed Material
for other material subject to Copyright and Similar Rights by digital file-sharing or similar means is NonCommercial
provided there is no payment of monetary compensation in connection with the exchange. k. Share means""")
    return text


def full_texts() -> dict[str, str]:
    """The terms of every known licence, without advice on how to use them."""
    texts = {}
    for file in files(__package__).joinpath("license_texts").iterdir():
        if file.name.endswith(".txt"):
            texts[file.name.removesuffix(".txt")] = _ADVICE.split(" ".join(file.read_text("utf-8").split()))[0]
    texts["AGPL-3.0"] = _affero(texts["GPL-3.0"])
    texts["BSD-2-Clause"] = _between(texts["BSD-3-Clause"], "3. Neither the name", "THIS SOFTWARE IS", "")
    by_sa = texts["CC-BY-SA-4.0"]
    for name, *permits in [("BY", True, True, False), ("BY-NC", False, True, False), ("BY-ND", True, False, False),
                           ("BY-NC-SA", False, True, True), ("BY-NC-ND", False, False, False)]:
        texts[f"CC-{name}-4.0"] = _creative_commons(by_sa, *permits)
    return texts

"""Wording of common licenses as templates (markup: see ``licenses``), without punctuation.

Whole licenses hold all of their mandatory wording.  The notices that files
carry in place of a long license, and mere mentions of one, have labels of their own.
"""

_AS_IS = """the software is provided as is without warranty of any kind express or implied including but not limited to the
warranties of merchantability fitness for a particular purpose and noninfringement in no event shall the authors
[[or copyright holders]] be liable for any claim damages or other liability whether in an action of contract tort or otherwise
arising from out of or in connection with the software or the use or other dealings in the software"""

_BSD_SOURCE_AND_BINARY = """redistribution and use in source and binary forms with or without modification are permitted provided
that the following conditions are met [[1]] redistributions of source code must retain the above copyright notice this list of
conditions and the following disclaimer [[2]] redistributions in binary form must reproduce the above copyright notice this list
of conditions and the following disclaimer in the documentation and or other materials provided with the distribution"""

_BSD_ADVERTISING = """[[3]] all advertising materials mentioning features or use of this software must display the following
acknowledgement this product includes software developed by {{20}}"""

_BSD_NO_ENDORSEMENT = """[[3]] [[4]] neither the name of {{12}} nor the names of [[its]] [[their]] contributors may be used to endorse
or promote products derived from this software without specific prior written permission"""

_BSD_DISCLAIMER = """this software is provided by {{12}} as is and any express or implied warranties including but not limited to the
implied warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall {{12}} be liable for any
direct indirect incidental special exemplary or consequential damages including but not limited to procurement of substitute goods
or services loss of use data or profits or business interruption however caused and on any theory of liability whether in contract
strict liability or tort including negligence or otherwise arising in any way out of the use of this software even if advised of the
possibility of such damage"""

_ISC_GRANT = """permission to use copy modify and [[or]] distribute this software for any purpose with or without fee is hereby granted"""

_ISC_DISCLAIMER = """the software is provided as is and {{6}} disclaims all warranties with regard to this software including all
implied warranties of merchantability and fitness in no event shall {{6}} be liable for any special direct indirect or consequential
damages or any damages whatsoever resulting from loss of use data or profits whether in an action of contract negligence or other
tortious action arising out of or in connection with the use or performance of this software"""

LICENSES = {
    "mit": f"""permission is hereby granted free of charge to any person obtaining a copy of this software and associated
documentation files the software to deal in the software without restriction including without limitation the rights to use copy
modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is
furnished to do so subject to the following conditions the above copyright notice and this permission notice
[[including the next paragraph]] shall be included in all copies or substantial portions of the software {_AS_IS}""",
    "bsd-2-clause": f"{_BSD_SOURCE_AND_BINARY} {_BSD_DISCLAIMER}",
    "bsd-3-clause": f"{_BSD_SOURCE_AND_BINARY} {_BSD_NO_ENDORSEMENT} {_BSD_DISCLAIMER}",
    "bsd-4-clause": f"{_BSD_SOURCE_AND_BINARY} {_BSD_ADVERTISING} {_BSD_NO_ENDORSEMENT} {_BSD_DISCLAIMER}",
    "isc": f"""{_ISC_GRANT} provided that the above copyright notice and this permission notice appear in all copies
{_ISC_DISCLAIMER}""",
    "0bsd": f"{_ISC_GRANT} {_ISC_DISCLAIMER}",
    "zlib": """this software is provided as is without any express or implied warranty in no event will the authors be held liable
for any damages arising from the use of this software permission is granted to anyone to use this software for any purpose including
commercial applications and to alter it and redistribute it freely subject to the following restrictions [[1]] the origin of this
software must not be misrepresented you must not claim that you wrote the original software if you use this software in a product an
acknowledgment in the product documentation would be appreciated but is not required [[2]] altered source versions must be plainly
marked as such and must not be misrepresented as being the original software [[3]] this notice may not be removed or altered from any
source distribution""",
    "unlicense": f"""this is free and unencumbered software released into the public domain anyone is free to copy modify publish use
compile sell or distribute this software either in source code form or as a compiled binary for any purpose commercial or non
commercial and by any means in jurisdictions that recognize copyright laws the author or authors of this software dedicate any and all
copyright interest in the software to the public domain we make this dedication for the benefit of the public at large and to the
detriment of our heirs and successors we intend this dedication to be an overt act of relinquishment in perpetuity of all present and
future rights to this software under copyright law {_AS_IS}""",
}

NOTICES = {
    "apache-2.0-notice": """licensed under the apache license version 2 0 [[the license]] you may not use this file except in
compliance with the license you may obtain a copy of the license at {{8}} unless required by applicable law or agreed to in writing
software distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express or
implied see the license for the specific language governing permissions and limitations under the license""",
    "gpl-notice": """is free software you can redistribute it and or modify it under the terms of the gnu [[lesser]] [[affero]]
general public license as published by the free software foundation either version {{2}} of the license or at your option any later
version""",
    "mpl-2.0-notice": """this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was not
distributed with this file you can obtain one at""",
    "cc-notice": "this work is licensed under [[a]] [[the]] creative commons attribution {{6}} license",
    "copyright": "copyright [[c]] {{8}} all rights reserved",
}

MENTIONS = {
    "apache-2.0-mention": "licensed under the apache license version 2 0",
    "mit-mention": "[[released]] [[licensed]] [[distributed]] under the mit license",
    "gpl-mention": "licensed under the gnu [[lesser]] [[affero]] general public license",
}

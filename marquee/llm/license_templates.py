"""License texts and notices as templates.

Words stand for themselves. ``<<optional>> ... <<end>>`` may be left out, and
``<<any N>>`` stands for up to N words of any kind. The wording follows the
published license texts. Some long licenses are known by the notice that they
prescribe, which their full text holds too, or by a clause of their own.
"""

from marquee.llm.gpl_terms import GPL_2, GPL_3

TEMPLATES = {
    "apache-2.0": "licensed under the apache license version 2 0",
    "gpl-2.0": """<<optional>>this <<any 3>><<end>> is licensed under the <<optional>>terms of the<<end>> gnu general public
        license <<optional>>as published by the free software foundation<<end>> version 2""",
    "gpl-3.0": """<<optional>>this <<any 3>><<end>> is licensed under the <<optional>>terms of the<<end>> gnu general public
        license <<optional>>as published by the free software foundation<<end>> version 3""",
    "gpl-2.0-notice": """modify it under the terms of the gnu general public license as published by the free software foundation
        <<optional>>either<<end>> version 2 <<optional>>of the license<<end>> <<optional>>or at your option any later version<<end>>""",
    "gpl-3.0-notice": """modify it under the terms of the gnu general public license as published by the free software foundation
        <<optional>>either<<end>> version 3 <<optional>>of the license<<end>> <<optional>>or at your option any later version<<end>>""",
    "gpl-1.0-notice": """modify it under the terms of the gnu general public license as published by the free software foundation
        <<optional>>either<<end>> version 1 <<optional>>or at your option any later version<<end>>""",
    "lgpl-2.0-notice": """modify it under the terms of the gnu library general public license as published by the free software
        foundation <<optional>>either<<end>> version 2 <<optional>>of the license<<end>> <<optional>>or at your option any later version<<end>>""",
    "lgpl-2.1-notice": """modify it under the terms of the gnu lesser general public license as published by the free software
        foundation <<optional>>either<<end>> version 2 1 <<optional>>of the license<<end>> <<optional>>or at your option any later version<<end>>""",
    "lgpl-3.0-notice": """modify it under the terms of the gnu lesser general public license as published by the free software
        foundation <<optional>>either<<end>> version 3 <<optional>>of the license<<end>> <<optional>>or at your option any later version<<end>>""",
    "lgpl-3.0-clause": """version of the gnu lesser general public license incorporates the terms and conditions of version 3 of the gnu
        general public license supplemented by the additional permissions listed below""",
    "gfdl-1.2-notice": """permission is granted to copy distribute and or modify this document under the terms of the gnu free
        documentation license version 1 2 <<optional>>or any later version published by the free software foundation<<end>>""",
    "gfdl-1.3-notice": """permission is granted to copy distribute and or modify this document under the terms of the gnu free
        documentation license version 1 3 <<optional>>or any later version published by the free software foundation<<end>>""",
    "mpl-1.1-notice": """contents of this file are subject to the mozilla public license version 1 1 <<optional>>the license<<end>> you may
        not use this file except in compliance with the license""",
    "mpl-2.0-notice": "source code form is subject to the terms of the mozilla public license v 2 0",
    "cc0-1.0-notice": "extent possible under law <<any 20>> waived all copyright and related or neighboring rights to",
    "cc0-1.0-clause": """affirmer hereby overtly fully permanently irrevocably and unconditionally waives abandons and surrenders all of
        affirmer s copyright and related rights""",
    "artistic-1.0-clause": """verbatim copies of the source form of the standard version of this package without restriction provided that
        you duplicate all of the original copyright notices and associated disclaimers""",
    "unlicense": """free and unencumbered software released into the public domain anyone is free to copy modify publish use compile
        sell or distribute this software either in source code form or as a compiled binary""",
    "bsl-1.0-clause": """permission is hereby granted free of charge to any person or organization obtaining a copy of the software and
        accompanying documentation covered by this license the software to use reproduce display distribute execute and
        transmit the software""",
    "zlib-clause": """altered source versions must be plainly marked as such and must not be misrepresented as being the original
        software""",
    "gpl-2.0-text": GPL_2,
    "gpl-3.0-text": GPL_3,
    "mit-notice": "released under the mit license",
    "cc-by-4.0": "licensed under <<optional>>a<<end>> cc by 4 0 <<optional>>license<<end>>",
    "cc-by-nc-4.0": "licensed under <<optional>>a<<end>> cc by nc 4 0 <<optional>>license<<end>>",
    "cc-by-sa-4.0": "licensed under <<optional>>a<<end>> cc by sa 4 0 <<optional>>license<<end>>",
    "mit-text": """permission is hereby granted free of charge to any person obtaining a copy of this software and associated
        documentation files the software to deal in the software without restriction including without limitation the
        rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit
        persons to whom the software is furnished to do so subject to the following conditions the above copyright
        notice and this permission notice <<optional>>including the next paragraph<<end>> shall be included in all copies
        or substantial portions of the software the software is provided as is without warranty of any kind express or
        implied including but not limited to the warranties of merchantability fitness for a particular purpose and
        noninfringement in no event shall <<any 20>> be liable for any claim damages or other liability whether in an
        action of contract tort or otherwise arising from out of or in connection with the software or the use or other
        dealings in the software""",
    "isc-text": """permission to use copy modify and or distribute this software for any purpose with or without fee is hereby
        granted provided that the above copyright notice and this permission notice appear in all copies the software is
        provided as is and <<any 20>> disclaims all warranties with regard to this software including all implied
        warranties of merchantability and fitness""",
    "bsd-text": """redistribution and use in source and binary forms with or without modification are permitted provided that
        the following conditions are met <<optional>>1<<end>> redistributions of source code must retain the above
        copyright notice this list of conditions and the following disclaimer <<optional>>2<<end>> redistributions in
        binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the
        documentation and or other materials provided with the distribution <<optional>><<optional>>3<<end>> neither the
        name of <<any 20>> nor the names of its contributors may be used to endorse or promote products derived from this
        software without specific prior written permission<<end>> this software is provided by <<any 20>> as is""",
}

"""Typical sentences of license texts and headers, by the license they belong to.

Sentences are lower-case with single spaces. One that several licenses share
stands under the family's name, such as bsd.
"""

SENTENCES = {
    "0bsd": ("permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted. the software is provided",),
    "afl-3.0": ("licensed under the academic free license version 3.0",),
    "agpl-3.0": (
        "under the terms of the gnu affero general public license as published by the free software foundation, either version 3 of the license",
        "the gnu affero general public license is a free, copyleft license for software and other kinds of works",
        "your modified version must prominently offer all users interacting with it remotely through a computer network",
    ),
    "apache-1.1": ("this product includes software developed by the apache software foundation",),
    "apache-2.0": (
        "www.apache.org/licenses/license-2.0",
        "unless required by applicable law or agreed to in writing, software distributed under the license is distributed on an",
        "terms and conditions for use, reproduction, and distribution",
        "each contributor hereby grants to you a perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright license",
        "you must cause any modified files to carry prominent notices stating that you changed the files",
        "you may add your own attribution notices within derivative works that you distribute",
    ),
    "apsl-2.0": ("this file contains original code and/or modifications of original code as defined in and that are subject to the apple public source license",),
    "artistic-1.0": (
        "such that the copyright holder maintains some semblance of artistic control over the development of the package",
        "you may make and give away verbatim copies of the source form of the standard version of this package without restriction",
    ),
    "artistic-2.0": (
        "you may distribute verbatim copies of the source form of the standard version of this package",
        "this license establishes the terms under which a given free software package may be copied, modified, distributed, and/or redistributed",
    ),
    "beerware": (
        "as long as you retain this notice you can do whatever you want with this stuff",
        "if we meet some day, and you think this stuff is worth it, you can buy me a beer in return",
    ),
    "blueoak-1.0.0": ("each contributor licenses you to do everything with this software that would otherwise infringe that contributor's copyright in it",),
    "bsd": (
        "redistribution and use in source and binary forms",
        "redistributions of source code must retain the above copyright notice",
        "redistributions in binary form must reproduce the above copyright notice",
        "this software is provided by the copyright holders and contributors",
        "this software is provided by the regents and contributors",
    ),
    "bsd-2-clause": ("the views and conclusions contained in the software and documentation are those of the authors and should not be interpreted as representing official policies",),
    "bsd-3-clause": (
        "nor the names of its contributors may be used to endorse or promote products derived from this software",
        "nor the names of contributors may be used to endorse or promote products derived from this software",
        "neither the name of the copyright holder nor the names of its contributors",
    ),
    "bsd-3-clause-clear": ("no express or implied licenses to any party's patent rights are granted by this license",),
    "bsd-4-clause": ("all advertising materials mentioning features or use of this software must display the following acknowledgement",),
    "bsl-1.0": (
        "permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation",
        "solely in the form of machine-executable object code generated by a source language processor",
        "www.boost.org/license_1_0.txt",
    ),
    "busl-1.1": (
        "the licensor hereby grants you the right to copy, modify, create derivative works, redistribute, and make non-production use of the licensed work",
        "effective on the change date, or the fourth anniversary of the first publicly available distribution of a specific version of the licensed work",
    ),
    "cc0-1.0": (
        "has waived all copyright and related or neighboring rights to",
        "has dedicated the work to the public domain by waiving all of his or her rights to the work worldwide under copyright law",
        "affirmer hereby overtly, fully, permanently, irrevocably and unconditionally waives, abandons, and surrenders",
        "creativecommons.org/publicdomain/zero/1.0",
    ),
    "cc-by-2.0": ("creativecommons.org/licenses/by/2.0",),
    "cc-by-2.5": ("creativecommons.org/licenses/by/2.5", "creative commons attribution 2.5 license"),
    "cc-by-3.0": ("creativecommons.org/licenses/by/3.0", "creative commons attribution 3.0 unported license"),
    "cc-by-4.0": ("creativecommons.org/licenses/by/4.0", "creative commons attribution 4.0 international license", "creative commons attribution 4.0 international public license"),
    "cc-by-nc-2.0": ("creativecommons.org/licenses/by-nc/2.0",),
    "cc-by-nc-3.0": ("creativecommons.org/licenses/by-nc/3.0", "creative commons attribution-noncommercial 3.0 unported license"),
    "cc-by-nc-4.0": ("creativecommons.org/licenses/by-nc/4.0", "creative commons attribution-noncommercial 4.0 international license", "creative commons attribution-noncommercial 4.0 international public license"),
    "cc-by-nc-nd-3.0": ("creativecommons.org/licenses/by-nc-nd/3.0", "creative commons attribution-noncommercial-noderivs 3.0 unported license"),
    "cc-by-nc-nd-4.0": (
        "creativecommons.org/licenses/by-nc-nd/4.0",
        "creative commons attribution-noncommercial-noderivatives 4.0 international license",
        "creative commons attribution-noncommercial-noderivatives 4.0 international public license",
    ),
    "cc-by-nc-sa-3.0": ("creativecommons.org/licenses/by-nc-sa/3.0", "creative commons attribution-noncommercial-sharealike 3.0 unported license"),
    "cc-by-nc-sa-4.0": (
        "creativecommons.org/licenses/by-nc-sa/4.0",
        "creative commons attribution-noncommercial-sharealike 4.0 international license",
        "creative commons attribution-noncommercial-sharealike 4.0 international public license",
    ),
    "cc-by-nd-3.0": ("creativecommons.org/licenses/by-nd/3.0", "creative commons attribution-noderivs 3.0 unported license"),
    "cc-by-nd-4.0": ("creativecommons.org/licenses/by-nd/4.0", "creative commons attribution-noderivatives 4.0 international license", "creative commons attribution-noderivatives 4.0 international public license"),
    "cc-by-sa-2.0": ("creativecommons.org/licenses/by-sa/2.0",),
    "cc-by-sa-2.5": ("creativecommons.org/licenses/by-sa/2.5",),
    "cc-by-sa-3.0": ("creativecommons.org/licenses/by-sa/3.0", "creative commons attribution-sharealike 3.0 unported license"),
    "cc-by-sa-4.0": ("creativecommons.org/licenses/by-sa/4.0", "creative commons attribution-sharealike 4.0 international license", "creative commons attribution-sharealike 4.0 international public license"),
    "cddl-1.0": (
        "the contents of this file are subject to the terms of the common development and distribution license",
        "when distributing covered code, include this cddl header in each file",
    ),
    "cecill-2.1": ("this software is governed by the cecill license under french law and abiding by the rules of distribution of free software",),
    "cecill-b": ("this software is governed by the cecill-b license under french law",),
    "cecill-c": ("this software is governed by the cecill-c license under french law",),
    "cpl-1.0": ("the accompanying program is provided under the terms of this common public license",),
    "ecl-2.0": ("licensed under the educational community license, version 2.0",),
    "elastic-2.0": ("you may not provide the software to third parties as a hosted or managed service",),
    "epl": ("the accompanying program is provided under the terms of this eclipse public license",),
    "epl-1.0": (
        "made available under the terms of the eclipse public license v1.0",
        "www.eclipse.org/legal/epl-v10.html",
    ),
    "epl-2.0": (
        "made available under the terms of the eclipse public license 2.0",
        "made available under the terms of the eclipse public license v2.0",
        "www.eclipse.org/legal/epl-2.0",
    ),
    "eupl-1.2": (
        "licensed under the eupl",
        "the licensor hereby grants you a worldwide, royalty-free, non-exclusive, sublicensable licence to do the following",
    ),
    "fsfap": ("copying and distribution of this file, with or without modification, are permitted in any medium without royalty",),
    "fsful": ("this configure script is free software; the free software foundation gives unlimited permission to copy, distribute and modify it",),
    "fsfullr": ("this file is free software; the free software foundation gives unlimited permission to copy and/or distribute it, with or without modifications",),
    "gfdl-1.3": (
        "permission is granted to copy, distribute and/or modify this document under the terms of the gnu free documentation license",
        "with no invariant sections, no front-cover texts, and no back-cover texts",
    ),
    "gpl": (
        "under the terms of the gnu general public license as published by the free software foundation",
        "you should have received a copy of the gnu general public license along with this program",
        "no covered work shall be deemed part of an effective technological measure",
        "each time you convey a covered work, the recipient automatically receives a license from the original licensors",
    ),
    "gpl-2.0": (
        "under the terms of the gnu general public license as published by the free software foundation; either version 2 of the license",
        "under the terms of the gnu general public license as published by the free software foundation; version 2",
        "under the terms of the gnu general public license version 2 as published by the free software foundation",
        "you may copy and distribute verbatim copies of the program's source code as you receive it",
        "each time you redistribute the program (or any work based on the program), the recipient automatically receives a license",
        "you must cause any work that you distribute or publish, that in whole or in part contains or is derived from the program",
    ),
    "gpl-3.0": (
        "under the terms of the gnu general public license as published by the free software foundation, either version 3 of the license",
        "under the terms of the gnu general public license as published by the free software foundation; either version 3 of the license",
        "the gnu general public license is a free, copyleft license for software and other kinds of works",
    ),
    "hpnd": (
        "permission to use, copy, modify and distribute this software and its documentation for any purpose and without fee is hereby granted",
        "permission to use, copy, modify, and distribute this software and its documentation for any purpose and without fee is hereby granted",
    ),
    "ijg": ("this software is based in part on the work of the independent jpeg group",),
    "isc": (
        "permission to use, copy, modify, and/or distribute this software for any purpose",
        "permission to use, copy, modify, and distribute this software for any purpose",
        "permission to use, copy, modify and distribute this software for any purpose",
    ),
    "json": ("the software shall be used for good, not evil",),
    "lgpl": (
        "under the terms of the gnu lesser general public license as published by the free software foundation",
        "you should have received a copy of the gnu lesser general public license along with this",
    ),
    "lgpl-2.0": (
        "under the terms of the gnu library general public license as published by the free software foundation",
        "you should have received a copy of the gnu library general public license along with this library",
    ),
    "lgpl-2.1": (
        "under the terms of the gnu lesser general public license as published by the free software foundation; either version 2.1 of the license",
        "under the terms of the gnu lesser general public license version 2.1 as published by the free software foundation",
        "this is the first released version of the lesser gpl",
    ),
    "lgpl-3.0": (
        "under the terms of the gnu lesser general public license as published by the free software foundation, either version 3 of the license",
        "under the terms of the gnu lesser general public license as published by the free software foundation; either version 3 of the license",
        "this version of the gnu lesser general public license incorporates the terms and conditions of version 3 of the gnu general public license",
        "you may convey a combined work under terms of your choice",
    ),
    "lppl-1.3c": (
        "this work may be distributed and/or modified under the conditions of the latex project public license",
        "this work has the lppl maintenance status",
    ),
    "mit": (
        "permission is hereby granted, free of charge",
        "to deal in the software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense",
        "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
        "the above copyright notice and this permission notice (including the next paragraph) shall be included in all copies or substantial portions of the software",
        "in no event shall the authors or copyright holders be liable for any claim, damages or other liability",
    ),
    "mpl-1.1": (
        "the contents of this file are subject to the mozilla public license version 1.1",
        "www.mozilla.org/mpl/mpl-1.1",
    ),
    "mpl-2.0": (
        "this source code form is subject to the terms of the mozilla public license, v. 2.0",
        "if a copy of the mpl was not distributed with this file, you can obtain one at",
        "covered software is provided under this license on an",
        "mozilla.org/mpl/2.0",
    ),
    "ms-rl": ("for any file you distribute that contains code from the software (in source code or binary format), you must provide recipients the source code to that file",),
    "mulanpsl-2.0": ("you can use this software according to the terms and conditions of the mulan psl v2",),
    "ncsa": (
        "to deal with the software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense",
        "redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimers",
    ),
    "ntp": ("permission to use, copy, modify, and distribute this software and its documentation for any purpose with or without fee is hereby granted",),
    "odbl-1.0": ("made available under the open database license", "opendatacommons.org/licenses/odbl/1.0"),
    "odc-by-1.0": ("made available under the open data commons attribution license", "opendatacommons.org/licenses/by/1.0"),
    "ofl-1.1": (
        "this font software is licensed under the sil open font license",
        "neither the font software nor any of its individual components, in original or modified versions, may be sold by itself",
        "to stimulate worldwide development of collaborative font projects",
        "scripts.sil.org/ofl",
    ),
    "openssl": (
        "this product includes software developed by the openssl project for use in the openssl toolkit",
        "this product includes cryptographic software written by eric young",
    ),
    "osl-3.0": ("licensed under the open software license version 3.0",),
    "pddl-1.0": ("made available under the public domain dedication and license", "opendatacommons.org/licenses/pddl/1.0"),
    "php-3.01": ("this source file is subject to version 3.01 of the php license", "this product includes php software, freely available from"),
    "postgresql": ("for any purpose, without fee, and without a written agreement is hereby granted",),
    "psf-2.0": (
        "this license agreement is between the python software foundation",
        "psf hereby grants licensee a nonexclusive, royalty-free, world-wide license to reproduce, analyze, test, perform and/or display publicly",
        "psf is making python available to licensee on an",
    ),
    "ruby": ("you may make and give away verbatim copies of the source form of the software without restriction",),
    "sleepycat": ("redistributions in any form must be accompanied by information on how to obtain complete source code for the db software",),
    "sspl-1.0": ("if you make the functionality of the program or a modified version available to third parties as a service",),
    "tcl": ("the authors hereby grant permission to use, copy, modify, distribute, and license this software and its documentation for any purpose",),
    "unicode": ("permission is hereby granted, free of charge, to any person obtaining a copy of the unicode data files",),
    "unlicense": (
        "this is free and unencumbered software released into the public domain",
        "anyone is free to copy, modify, publish, use, compile, sell, or distribute this software",
        "the author or authors of this software dedicate any and all copyright interest in the software to the public domain",
    ),
    "upl-1.0": ("permission is hereby granted to any person obtaining a copy of this software, associated documentation and/or data",),
    "vim": ("there are no restrictions on distributing unmodified copies of vim",),
    "w3c": ("permission to copy, modify, and distribute this software and its documentation, with or without modification, for any purpose and without fee or royalty is hereby granted",),
    "wtfpl": ("do what the fuck you want to",),
    "x11": ("shall not be used in advertising or otherwise to promote the sale, use or other dealings in this software",),
    "zlib": (
        "permission is granted to anyone to use this software for any purpose, including commercial applications",
        "the origin of this software must not be misrepresented; you must not claim that you wrote the original software",
        "altered source versions must be plainly marked as such, and must not be misrepresented as being the original software",
        "this notice may not be removed or altered from any source distribution",
    ),
    "zpl-2.1": ("this software is subject to the provisions of the zope public license, version 2.1",),
}

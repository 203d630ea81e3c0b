"""Sentence patterns for licence notices, and rules that map sentence sequences to licences."""

# Prefilter: every pattern below contains one of these keywords, so other sentences can be skipped.
LICENCE_KEYWORDS = (
    "licen",
    "right",
    "permi",
    "distribut",
    "warrant",
    "endorse",
    "acknowledg",
    "domain",
    "commons",
    "under",
)

_UNDER = (
    r"(?<!\bnot )(?<!\bnever )(?<!\bno longer )"
    r"(?:licensed|released|distributed|published|available|provided|shared) under"
    r" (?:the terms of )?(?:the |an? )?"
)
_GRANT = rf"(?:{_UNDER}|governed by (?:the |an? )|spdx license identifier |^license )"
_VERSION = r" ?(?:license )?(?:version |v ?)?"
_GPL = r"(?:gnu )?(?:general public license|gpl)"
_LGPL = r"(?:gnu )?(?:(?:lesser|library) general public license|lgpl)"
_AGPL = r"(?:gnu )?(?:affero general public license|agpl)"
_FREE_SOFTWARE = rf"(?:{_GRANT}|modify it under the terms of the )"
_BY_THE_FSF = r"(?: as published by the free software foundation)?(?: either)?"
_CC_BY = rf"{_GRANT}(?:cc by|creative commons attribution)"
_NC = r" (?:nc|non ?commercial)"
_SA = r" (?:sa|share ?alike)"
_ND = r" (?:nd|no ?deriv(?:ative)?s)"

# Maps sentence ids to patterns, matched against normalised text (lower-case words and numbers).
SENTENCES = {
    "copyright": r"copyright (?:c )?\d{4}",
    "rights_reserved": r"all rights reserved",
    "as_is": r"provided (?:by .{1,200} )?as is .{0,80}warrant(?:y|ies)",
    "mit_grant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit_keep_notice": r"copyright notice and this permission notice .{0,40}shall be included",
    "mit_named": rf"{_GRANT}(?:mit|expat)",
    "isc_grant": r"permission to use copy modify and (?:or )?distribute this software for any"
    r" purpose with or without fee is hereby granted",
    "isc_named": rf"{_GRANT}isc",
    "bsd_grant": r"redistribution and use in source and binary forms with or without modification"
    r" are permitted",
    "bsd_keep_source": r"redistributions of source code must retain",
    "bsd_keep_binary": r"redistributions in binary form must reproduce",
    "bsd_advertising": r"all advertising materials .{1,80} must display the following"
    r" acknowledge?ment",
    "bsd_no_endorsement": r"be used to endorse or promote products derived from",
    "bsd_2_named": rf"{_GRANT}(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "bsd_3_named": rf"{_GRANT}(?:bsd 3 clause|3 clause bsd|(?:new|modified) bsd)",
    "apache_2_named": rf"{_GRANT}apache{_VERSION}2",
    "mpl_2_named": rf"(?:{_GRANT}mpl|(?:{_GRANT}|terms of the )mozilla public license){_VERSION}2",
    "agpl_3_named": rf"{_FREE_SOFTWARE}{_AGPL}{_BY_THE_FSF}{_VERSION}3",
    "lgpl_2_named": rf"{_FREE_SOFTWARE}{_LGPL}{_BY_THE_FSF}{_VERSION}2 1",
    "lgpl_3_named": rf"{_FREE_SOFTWARE}{_LGPL}{_BY_THE_FSF}{_VERSION}3",
    "gpl_2_named": rf"{_FREE_SOFTWARE}{_GPL}{_BY_THE_FSF}{_VERSION}2",
    "gpl_3_named": rf"{_FREE_SOFTWARE}{_GPL}{_BY_THE_FSF}{_VERSION}3",
    "later_version": r"of the license or at your option any later version",
    "cc_by_nc_nd_named": rf"{_CC_BY}{_NC}{_ND}",
    "cc_by_nc_sa_named": rf"{_CC_BY}{_NC}{_SA}",
    "cc_by_nc_named": rf"{_CC_BY}{_NC}(?!{_SA}\b|{_ND}\b)",
    "cc_by_nd_named": rf"{_CC_BY}{_ND}",
    "cc_by_sa_named": rf"{_CC_BY}{_SA}",
    "cc_by_named": rf"{_CC_BY}(?!{_NC}\b|{_SA}\b|{_ND}\b)",
    "cc0_named": rf"{_GRANT}(?:cc0|creative commons zero)",
    "unlicense_release": r"free and unencumbered software released into the public domain",
    "unlicense_grant": r"anyone is free to copy modify publish use compile sell or distribute",
}

# Licence categories, from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "reserved")

_BSD = ("bsd_grant", "bsd_keep_source", "bsd_keep_binary")

# Each rule is (licence, category, required sentence sequence). Rules apply in order and consume
# the sentences they match, so a licence that extends another must be listed before it.
RULES = (
    ("BSD-4-Clause", "permissive", (*_BSD, "bsd_advertising", "bsd_no_endorsement")),
    ("BSD-3-Clause", "permissive", (*_BSD, "bsd_no_endorsement")),
    ("BSD-2-Clause", "permissive", (*_BSD, "as_is")),
    ("MIT", "permissive", ("mit_grant", "mit_keep_notice")),
    ("MIT-0", "permissive", ("mit_grant", "as_is")),
    ("ISC", "permissive", ("isc_grant", "as_is")),
    ("Unlicense", "public_domain", ("unlicense_release", "unlicense_grant")),
    ("AGPL-3.0-or-later", "copyleft", ("agpl_3_named", "later_version")),
    ("LGPL-2.1-or-later", "copyleft", ("lgpl_2_named", "later_version")),
    ("LGPL-3.0-or-later", "copyleft", ("lgpl_3_named", "later_version")),
    ("GPL-2.0-or-later", "copyleft", ("gpl_2_named", "later_version")),
    ("GPL-3.0-or-later", "copyleft", ("gpl_3_named", "later_version")),
    ("AGPL-3.0", "copyleft", ("agpl_3_named",)),
    ("LGPL-2.1", "copyleft", ("lgpl_2_named",)),
    ("LGPL-3.0", "copyleft", ("lgpl_3_named",)),
    ("GPL-2.0", "copyleft", ("gpl_2_named",)),
    ("GPL-3.0", "copyleft", ("gpl_3_named",)),
    ("MPL-2.0", "copyleft", ("mpl_2_named",)),
    ("Apache-2.0", "permissive", ("apache_2_named",)),
    ("BSD-2-Clause", "permissive", ("bsd_2_named",)),
    ("BSD-3-Clause", "permissive", ("bsd_3_named",)),
    ("ISC", "permissive", ("isc_named",)),
    ("MIT", "permissive", ("mit_named",)),
    ("CC-BY-NC-ND", "restricted", ("cc_by_nc_nd_named",)),
    ("CC-BY-NC-SA", "restricted", ("cc_by_nc_sa_named",)),
    ("CC-BY-NC", "restricted", ("cc_by_nc_named",)),
    ("CC-BY-ND", "restricted", ("cc_by_nd_named",)),
    ("CC-BY-SA", "copyleft", ("cc_by_sa_named",)),
    ("CC-BY", "permissive", ("cc_by_named",)),
    ("CC0-1.0", "public_domain", ("cc0_named",)),
    ("All-Rights-Reserved", "reserved", ("rights_reserved",)),
)

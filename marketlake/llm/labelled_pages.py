"""Made-up web pages with labels, to train the main-text model on.

``data-main="1"`` marks an element whose text belongs to the main text, ``data-main="0"`` one whose
text does not. Elements without the mark take that of their parent; outside all marks it is 0.
"""

_LONG = "The river rose through the night and by morning the lower fields were under water, which nobody in the village had seen before."
_MORE = "Engineers measured the walls twice, compared both results with the old plans, and found that the second floor leans to the west."
_SHORT = "It took two hours."
_LINKS = "".join(f'<li><a href="/{x}">{x}</a></li>' for x in ("Home", "World", "Local news", "Sport", "About us"))
_TEASERS = "".join(f'<li><a href="/{i}">{x}</a></li>' for i, x in enumerate(("Ten bridges to see this spring", "Why the harbour closed", "What the mayor said")))

PAGES = [
    f"""<html><head><title>River</title></head><body><nav><ul>{_LINKS}</ul></nav><div class="ad">Buy two boats and pay for one. Only today.</div>
    <article data-main="1"><h1>River rises</h1><p>{_LONG}</p><p>{_SHORT}</p><p>{_MORE}</p></article><footer>&copy; 2020 The Paper. All rights reserved.</footer></body></html>""",
    f"""<body><header><h2>The Daily Paper</h2><p>News since 1901</p></header><main data-main="1"><h1>Walls</h1><p>{_MORE}<p>{_LONG}<ul><li>Old plans</li><li>New plans</li></ul>
    <aside data-main="0"><h3>Related</h3><ul>{_TEASERS}</ul></aside><p>{_SHORT}</main><footer><ul>{_LINKS}</ul><p>Contact the editors by mail.</p></footer></body>""",
    f"""<body><div id="menu"><a href="/">Home</a> <a href="/a">Archive</a></div><div id="sidebar"><p>{_MORE}</p><ul>{_TEASERS}</ul></div>
    <div id="content" data-main="1"><h1>Harbour</h1><div><p>{_LONG}</p></div><div><p>{_SHORT}</p><blockquote>{_MORE}</blockquote></div></div>
    <div class="comments"><h3>3 comments</h3><div class="comment"><p>{_LONG}</p></div><div class="comment"><p>I do not agree with this at all.</p></div></div></body>""",
    f"""<body><div class="cookie-notice"><p>We use cookies to make this site better. By staying here you accept that.</p><button>Accept</button></div>
    <div class="wrapper"><div class="post-body" data-main="1"><h2>Second floor</h2><p>{_MORE}</p><pre>width 12
    height 9</pre><p>{_LONG}</p><div class="ad-slot" data-main="0"><p>Insurance for houses of every kind, from 5 a month.</p></div><p>{_SHORT}</p></div>
    <form><label>Your name</label><input><p>Send us your opinion and we will print it.</p><button>Send</button></form></div></body>""",
    f"""<body><table><tr><td class="nav"><ul>{_LINKS}</ul></td><td class="story" data-main="1"><h1>Fields</h1><p>{_LONG}</p><p>{_MORE}</p>
    <table><tr><th>Day</th><th>Level</th></tr><tr><td>Monday</td><td>3 m</td></tr></table></td></tr></table><div class="footer"><p>Printed on paper from local wood.</p></div></body>""",
    f"""<body><section class="newsletter"><h3>Subscribe</h3><p>Get all our stories by mail every morning. It is free.</p></section><article data-main="1"><h1>Night</h1>
    <section><h2>Before</h2><p>{_LONG}</p></section><section><h2>After</h2><p>{_MORE}</p><ol><li>{_SHORT}</li><li>{_LONG}</li></ol></section>
    <figure><figcaption>The river in March.</figcaption></figure><div class="share" data-main="0"><a href="/s">Share</a> <a href="/m">Mail</a></div></article>
    <section id="comments"><article class="comment"><p>{_MORE}</p></article><article class="comment"><p>{_SHORT}</p></article></section></body>""",
    f"""<body><div><a href="/">Home</a> | <a href="/t">Travel</a> | <a href="/f">Food</a></div><div data-main="1"><h1>Bread</h1><p>{_LONG}</p><p>{_MORE}</p><p>{_LONG}</p></div>
    <div><a href="/p">Privacy</a> | <a href="/i">Imprint</a></div></body>""",
    f"""<body><header role="banner"><nav>{_TEASERS}</nav></header><div role="main" data-main="1"><p>{_SHORT}</p><p>{_MORE}</p><p>Yes.</p><dl><dt>Wall</dt><dd>{_LONG}</dd></dl></div>
    <aside class="promo"><p>{_LONG}</p></aside><div class="notice"><p>This page was moved. Please change your bookmarks.</p></div></body>""",
    f"""<body><nav><ul>{_LINKS}</ul></nav><article data-main="1"><h1>Yes</h1><p>Short.</p></article><div class="sponsored"><p>{_MORE}</p></div><footer>{_LONG}</footer></body>""",
    f"""<body><ul class="breadcrumbs"><li>Home</li><li>Local</li></ul><div class="entry-content" data-main="1">{_LONG}<br>{_SHORT}<p>{_MORE} <a href="/x">See the plans</a>.</p></div>
    <div class="author-box sidebar"><p>The author lives by the river and writes about houses.</p></div><div class="related-posts"><p>{_SHORT}</p><ul>{_TEASERS}</ul></div></body>""",
]

"""Small labelled pages that the main-text model is trained on.

The pages are put together from made-up parts: what stands before an article, its
container, its content, what interrupts it, and what follows it.  ``data-main``
marks the elements that hold the article.
"""

_LONG = ("The council met on Tuesday to discuss the new bridge, and after three hours of debate the members agreed on a plan. "
         "Work is due to begin in spring, once the river has fallen and the old piers have been inspected by the engineers.")
_MEDIUM = "Residents on both banks had asked for a crossing that also serves cyclists."
_SHORT = "The vote was close."
_MENU = '<ul><li><a href="/a">Home</a></li><li><a href="/b">World news</a></li><li><a href="/c">Sport</a></li></ul>'
_RIGHTS = "<p>© Example Press · All rights reserved.</p>"
_ADVERT = "Fresh coffee delivered to your door every week. Order today."

#: The elements of an article, in order; the last one stands after what interrupts it.
CONTENTS = (
    ("<h1 data-main>New bridge agreed</h1>", f"<p data-main>{_LONG}</p>", f"<p data-main>{_SHORT}</p>", f"<p data-main>{_MEDIUM}</p>"),
    ("<p data-main>Hi</p>",),
    (f"<h2 data-main>New bridge agreed</h2><p data-main>{_LONG}</p>", f"<blockquote data-main>{_SHORT}</blockquote>", "<p data-main>Agreed</p>"),
    (f"<p data-main>{_MEDIUM}</p>", '<ul data-main><li><a href="/plan">The plan</a></li><li><a href="/map">A map of the site</a></li></ul>',
     f"<p data-main>{_LONG}</p>"),
    (f"<header data-main><h1>Bridge</h1></header><p data-main>{_SHORT}</p>",
     "<table data-main><tr><th>Length</th><td>210 m</td></tr></table>", f"<pre data-main>{_SHORT}</pre>"),
    (f"<div data-main>{_LONG}<br>{_MEDIUM}</div>", f"<ol data-main><li>{_MEDIUM}</li><li>{_SHORT}</li></ol>", f"<p data-main>{_SHORT}</p>"),
    (f"<figure data-main><figcaption>The old piers</figcaption></figure><p data-main>{_LONG}</p>",
     f"<section data-main><h3>Costs</h3><p>{_MEDIUM}</p></section>", f'<p data-main><a href="/next">{_SHORT}</a></p>'),
)
#: Start and end of what holds an article.
CONTAINERS = (
    ("<article>", "</article>"), ('<main><article class="post">', "</article></main>"), ('<div class="post-content">', "</div>"),
    ('<div id="main"><div>', "</div></div>"), ("<main>", "</main>"), ('<section class="story"><div class="text">', "</div></section>"),
    ("<div>", "</div>"), ('<article><div class="entry-content">', "</div></article>"), ("", ""),
)
#: What can interrupt or close an article, inside its container.
INSERTS = (
    "",
    f'<div class="comments"><p>{_LONG}</p><p>{_SHORT}</p></div>',
    f'<form class="newsletter"><p>{_MEDIUM}</p><label>Your address</label><button>Send</button></form>',
    f"<aside><h2>Related</h2><p>{_LONG}</p></aside>",
    f'<div class="advert"><p>{_ADVERT}</p><p>{_LONG}</p></div>',
    f'<div class="subscribe"><h3>Get our letter</h3><p>{_MEDIUM}</p></div>',
    f'<section id="comments"><ol><li class="comment"><div class="comment-body"><p>{_LONG}</p></div></li><li><p>{_MEDIUM}</p></li></ol></section>',
    '<div class="share"><a href="/s">Share</a></div>',
    f"<nav>{_MENU}</nav>",
    f'<div class="related"><ul><li><a href="/r">{_MEDIUM}</a></li></ul></div>',
    f"<footer><p>{_MEDIUM}</p></footer>",
    f'<div class="signup"><p>{_SHORT}</p></div>',
    f'<div class="promo">{_SHORT}</div>',
)
BEFORE = (
    f'<nav>{_MENU}</nav><div class="ad">{_ADVERT}</div>',
    f"<header><h1>Example Press</h1><p>News from the valley.</p></header><nav>{_MENU}</nav>",
    f'<div class="navbar">{_MENU}</div><div class="banner"><p>{_LONG}</p></div>',
    f'<div class="cookie-notice"><p>We use cookies to improve this site. Read our policy.</p></div><div id="menu">{_MENU}</div>',
    "",
)
AFTER = (
    f"<footer>{_RIGHTS}</footer>",
    f"<aside><h2>Related</h2><p>{_LONG}</p></aside><footer>{_RIGHTS}<p>{_MEDIUM}</p></footer>",
    f'<div class="comments"><h3>2 comments</h3><div class="comment"><p>{_MEDIUM}</p></div><div class="comment"><p>{_LONG}</p></div></div>'
    f'<div class="footer">{_RIGHTS}</div>',
    f'<div class="sidebar"><p>{_LONG}</p><p>{_MEDIUM}</p></div><form><p>{_MEDIUM}</p></form>',
    "",
    f"<footer><p>{_LONG}</p></footer>",
)


def labelled_pages(count: int = 198) -> list[str]:
    """``count`` pages, each list of parts taken in turn; their lengths differ, so the parts meet in changing company."""
    pages = []
    for k in range(count):
        *first, last = CONTENTS[k % len(CONTENTS)]
        start, end = CONTAINERS[k % len(CONTAINERS)]
        insert = INSERTS[k % len(INSERTS)]
        body = "".join([*first, insert, last] if k % 2 else [*first, last, insert])
        before, after = BEFORE[k % len(BEFORE)], AFTER[k // 2 % len(AFTER)]
        pages.append(f"<html><head><title>Bridge</title></head><body>{before}{start}{body}{end}{after}</body></html>")
    return pages

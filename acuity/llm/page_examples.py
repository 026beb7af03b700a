"""Small labelled pages from which the block tree is learned.  All of them are made up.

Each page is a list of (main text?, markup).  The blocks of a piece of markup share its label.
"""

_LONG = ("The ferry leaves the harbour at seven and reaches the island before noon, except in winter, "
         "when storms can keep it at the pier for days and the village lives on what it has stored.")
_MORE = ("Nobody minds much, says the baker, who has kept the shop for thirty years and still opens "
         "the door at five in the morning for the fishermen who wait in the cold outside.")
_MENU = '<ul><li><a href="/">Home</a></li><li><a href="/news">News</a></li><li><a href="/shop">Shop</a></li></ul>'

PAGES: list[list[tuple[int, str]]] = [
    [(0, f"<nav>{_MENU}</nav>"),
     (0, '<div class="ad">Save ten percent on all boots this week only.</div>'),
     (1, f"<article><h1>Winter on the island</h1><p>{_LONG}</p><p>So it goes.</p><p>{_MORE}</p><p>The end.</p></article>"),
     (0, "<footer>&copy; 2020 Island Post &middot; All rights reserved</footer>")],
    [(0, f'<header><div class="logo">Harbour News</div>{_MENU}</header>'),
     (0, '<div id="cookie-notice">We use cookies to make this page better for you.<button>Accept</button></div>'),
     (1, f"<main><h1>Storm closes the pier</h1><p>{_LONG} {_MORE}</p><ul><li>Bring a coat.</li><li>Call first.</li></ul></main>"),
     (0, f'<aside><h3>Most read</h3>{_MENU}</aside>'),
     (0, f'<section class="comments"><h2>Comments</h2><div><b>Ann</b><p>I was there and it was cold, {_MORE}</p></div></section>'),
     (0, "<footer><p>Contact the editors by letter or telephone.</p></footer>")],
    [(0, f'<div class="menu">{_MENU}</div>'),
     (1, f"<h1>A shop at five</h1><p>{_MORE}</p><p>{_LONG}</p><p>He laughs.</p><p>{_MORE}</p>"),
     (0, '<div class="sidebar"><p>Our newsletter tells you every week what the island talks about.</p></div>'),
     (0, '<form><label>Your address</label><p>Sign up for letters from the harbour and the shop.</p></form>'),
     (0, '<p><a href="/a">About us</a> <a href="/b">Terms</a> <a href="/c">Privacy</a></p>')],
    [(0, '<p><a href="/">Start</a> | <a href="/all">All stories</a></p>'),
     (1, f"<p>{_LONG}</p><blockquote>It is cold, but it is ours, and nobody here wants another life.</blockquote><p>{_MORE}</p>"),
     (0, '<p><a href="/1">Next story</a></p><p><a href="/2">Ten tips for a warm house in winter</a></p>')],
    [(1, f'<article><header><h1>Bread</h1></header><p>{_MORE}</p><p>See <a href="/f">the ferry plan</a> for more of this and of other ways.</p>'
         '<p>Flour.</p><p><a href="/r">The recipe</a></p></article>'),
     (0, f'<article><nav>{_MENU}</nav><div class="advert">Ovens for every house and every purse.</div>'
         '<aside>Read also what others wrote about bread.</aside></article>')],
    [(0, '<p><a href="/">Front page</a></p><p>You are here</p><p><a href="/c">Cooking</a></p>'),
     (1, f"<h2>Soup for a storm</h2><p>{_LONG}</p><p>Stir well.</p><p>{_MORE}</p>"),
     (0, '<p><a href="/s">Soup</a></p><p>More to cook</p><p><a href="/b">Bread</a></p><p>Print</p><p><a href="/p">Pies</a></p>')],
    [(0, f"<nav>{_MENU}</nav>"),
     (1, f'<div class="content has-sidebar"><article class="post no-comments"><h1>Nets</h1><p>{_LONG}</p><p>Mend.</p><p>{_MORE}</p><p>Good night.</p></article>'),
     (0, f'<div class="sidebar"><p>Our newsletter tells you every week what the island talks about.</p>{_MENU}</div></div>')],
    [(0, f'<form id="page" action="/"><div class="site-header">{_MENU}</div>'),
     (1, f"<main><h1>Ropes</h1><p>{_MORE}</p><p>Old ones hold.</p><p>{_LONG}</p><p>So they say.</p></main></form>")],
]

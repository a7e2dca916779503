"""HTML pages that embed the same article in the layouts of common publishing systems.

All pages, notices and reader comments are synthetic.
"""

from tests.llm.corpus import generate_text

ONE, TWO, THREE, OTHER, ANOTHER = (
    generate_text(f"paragraph {n}", 35 + 6 * n) + "." for n in range(5)
)
TITLE = "Rain returns to the valley"
ARTICLE = "\n".join([TITLE, ONE, TWO, THREE])

_H1 = f"<h1>{TITLE}</h1>"
_TEXT = f"<p>{ONE}</p><p>{TWO}</p><p>{THREE}</p>"
_LINKS = (
    "<ul>"
    + "".join(
        f"<li><a href='/'>{name}</a></li>"
        for name in ("Home", "World", "Sport", "About")
    )
    + "</ul>"
)
_LEGAL = "© 2020 Example Press. All rights reserved."

PAGES = {
    "blog": f"""<div id="page" class="site"><header id="masthead"><p class="site-title"><a href="/">Blog</a></p>
        <nav>{_LINKS}</nav></header><div id="content" class="site-content"><div id="primary"><main id="main">
        <article class="post type-post tag-weather category-news"><header class="entry-header">{_H1}</header>
        <div class="entry-content">{_TEXT}</div><footer class="entry-footer">Posted in <a href="/">News</a></footer>
        </article><div id="comments"><h2>2 thoughts</h2><ol><li><article class="comment-body"><footer>Sam says:</footer>
        <div class="comment-content"><p>{OTHER}</p></div></article></ol></div></main></div>
        <aside id="secondary"><section class="widget"><h2>Archives</h2>{_LINKS}</section></aside></div>
        <footer id="colophon">{_LEGAL}</footer></div>""",
    "roles": f"""<div role="banner">Example Press</div><div role="navigation">{_LINKS}</div>
        <div role="main">{_H1}{_TEXT}</div><div role="complementary"><p>{OTHER}</p></div>
        <div role="contentinfo">{_LEGAL}</div><div role="dialog"><p>{ANOTHER}</p></div>""",
    "grid": f"""<div class="navbar">{_LINKS}</div><div class="container"><div class="row"><div class="col-md-8">
        {_H1}{_TEXT}</div><div class="col-md-4"><div class="card"><h5>About</h5><p>{OTHER}</p></div>
        <div class="card"><h5>Links</h5>{_LINKS}</div></div></div></div><div class="py-5"><p>{_LEGAL}</p></div>""",
    "all in a form": f"""<body><form id="aspnetForm" method="post"><div id="header">{_LINKS}</div>
        <div id="content">{_H1}{_TEXT}</div><div id="footer">{_LEGAL}</div></form></body>""",
    "wrapper named for its sidebar": f"""<nav>{_LINKS}</nav><div class="content-sidebar-wrap"><main><article>
        {_H1}{_TEXT}</article></main><aside><p>{OTHER}</p></aside></div><footer>{_LEGAL}</footer>""",
    "wrapper named for its menu": f"""<div class="page nav-closed has-ads"><div class="menu">{_LINKS}</div>
        <div class="story">{_H1}{_TEXT}</div><div class="footer">{_LEGAL}</div></div>""",
    "article with state classes": f"""<nav>{_LINKS}</nav><article class="post comments-open has-banner">{_H1}{_TEXT}
        </article><section class="comments"><article><p>{OTHER}</p></article></section><footer>{_LEGAL}</footer>""",
    "adverts between paragraphs": f"""<header>{_LINKS}</header><article>{_H1}<p>{ONE}</p><div class="ad-slot">
        <p>{OTHER}</p></div><p>{TWO}</p><div class="newsletter"><h3>Stay informed</h3><p>{ANOTHER}</p></div>
        <p>{THREE}</p></article><footer>{_LEGAL}</footer>""",
    "article in parts": f"""<div class="top">{_LINKS}</div><div class="headline">{_H1}</div>
        <div class="text"><p>{ONE}</p><p>{TWO}</p></div><div class="promo"><p>{OTHER}</p></div>
        <div class="text"><p>{THREE}</p></div><div class="bottom">{_LEGAL}</div>""",
    "a box for each paragraph": f"""<div id="root"><div class="x1">{_LINKS}</div><div class="x2"><div>{_H1}</div>
        <div><div><p>{ONE}</p></div></div><div><div><p>{TWO}</p></div></div><div><div><p>{THREE}</p></div></div></div>
        <div class="x3">{_LINKS}<span>{_LEGAL}</span></div></div>""",
    "more comments than article": f"""<div id="nav">{_LINKS}</div><div id="story">{_H1}{_TEXT}</div>
        <div id="discussion">{f"<div class='post'><b>Kim</b><p>{OTHER}</p><p>{ANOTHER}</p></div>" * 40}</div>""",
    "unnamed comments behind an article": f"""<nav>{_LINKS}</nav><main><article>{_H1}{_TEXT}</article><section>
        <h3>What readers say</h3>{f"<div><span>Kim</span><p>{OTHER}</p><p>{ANOTHER}</p></div>" * 4}</section></main>""",
    "teasers as articles": f"""<nav>{_LINKS}</nav><main><article>{_H1}{_TEXT}</article><section><h2>Next</h2>
        {f"<article><h3><a href='/'>Snow in May</a></h3><p>{OTHER}</p></article>" * 3}</section></main>""",
    "boilerplate first": f"""<div class="consent"><h1>Your privacy</h1><p>{OTHER}</p><p>{ANOTHER}</p><p>{OTHER}</p>
        </div><aside><p>{ANOTHER}</p><p>{OTHER}</p></aside><div class="mega-menu">{_LINKS * 30}</div>
        <div>{_H1}{_TEXT}</div>""",
    "fonts and breaks": f"""<center><a href="/">Home</a> | <a href="/">Mail</a></center><table><tr><td>{_LINKS}</td>
        <td>{_H1}<font>{ONE}<br><br>{TWO}<br><br>{THREE}</font></td></tr></table><center>{_LEGAL}</center>""",
    "rows of a table": f"""<table><tr><td colspan="2">Example Press</td></tr><tr><td>{_LINKS}</td>
        <td>{_H1}{_TEXT}</td></tr><tr><td colspan="2">{_LEGAL}</td></tr></table>""",
    "nested replies": f"""<nav>{_LINKS}</nav><div class="entry">{_H1}{_TEXT}</div><ul class="commentlist"><li>
        <cite>Kim</cite><p>{OTHER}</p><ul class="children"><li><cite>Sam</cite><p>{ANOTHER}</p></ul></ul>""",
    "flat": f"""<body><p><a href="/">Home</a> &gt; <a href="/">News</a></p>{_H1}{_TEXT}<hr>
        <address>{_LEGAL}</address></body>""",
}

# Held-out set: the labeller's training layouts were written independently of these pages.
HELD_OUT_PAGES = {
    "encyclopedia": f"""<div id="siteNotice"><p>{OTHER}</p></div><div id="content">{_H1}<div id="bodyContent">
        <div class="parser-output">{_TEXT}</div><div id="catlinks">{_LINKS}</div></div></div>
        <div id="panel"><h3>Tools</h3>{_LINKS}</div><div id="footer"><ul><li>{_LEGAL}</li></ul></div>""",
    "manual": f"""<div class="related">{_LINKS}</div><div class="document"><div class="bodywrapper"><section>
        {_H1}<p>{ONE}</p><section><p>{TWO}</p><p>{THREE}</p></section></section></div><div class="leftbar">
        <h3>Contents</h3>{_LINKS}<form><input><label>Quick search</label></form></div></div><div>{_LEGAL}</div>""",
    "magazine": f"""<a href="#m">Skip to content</a><header><div>Example Press</div>{_LINKS}</header><main id="m">
        <div class="ArticleHeader">{_H1}</div><div class="ShareBar">{_LINKS}</div><div class="ArticleBody">{_TEXT}
        </div><div class="MostRead"><h2>Most read</h2>{_LINKS}</div></main><footer><small>{_LEGAL}</small></footer>""",
    "utility classes": f"""<div class="flex p-4">{_LINKS}</div><main class="mx-auto"><div class="prose">{_H1}{_TEXT}
        </div></main><div class="fixed bottom-0"><p>We use cookies to count visits.</p><button>OK</button></div>""",
    "german names": f"""<div id="kopf"><a href="/">Beispiel</a></div><div id="leiste">{_LINKS}</div><div id="inhalt">
        {_H1}{_TEXT}</div><div id="kommentare"><h3>Kommentare</h3><div><i>Kim</i><p>{OTHER}</p></div>
        <div><i>Sam</i><p>{ANOTHER}</p></div></div><div id="fuss">{_LEGAL}</div>""",
    "author box": f"""<header>{_LINKS}</header><section class="single"><div class="single__text">{_H1}{_TEXT}</div>
        <div class="author-bio"><h4>About the author</h4><p>{OTHER}</p></div></section><footer>{_LINKS}</footer>""",
    "shop": f"""<div class="strip">Free delivery this week</div><div class="hdr">{_LINKS}</div><div class="cms">
        {_H1}<div class="rte">{_TEXT}</div></div><div class="ftr">{_LINKS}<p>{_LEGAL}</p></div>""",
    "survey in the article": f"""<nav>{_LINKS}</nav><article>{_H1}<p>{ONE}</p><form><p>{OTHER}</p><input></form>
        <p>{TWO}</p><p>{THREE}</p></article><div class="feedback"><h3>Reactions</h3><div><p>{ANOTHER}</p></div></div>""",
    "capital tags": f"""<BODY><DIV ID=NAV>{_LINKS}</DIV><DIV ID=STORY><H1>{TITLE}</H1><P>{ONE}<P>{TWO}<P>{THREE}</DIV>
        <DIV CLASS=SIDEBAR><P>{OTHER}</DIV><DIV ID=FOOTER>{_LEGAL}</DIV>""",
    "sidebar first": f"""<div class="k1">{_LINKS}</div><div class="k2"><h4>Elsewhere</h4>{_LINKS}<p>{OTHER}</p></div>
        <div class="k3">{_H1}{_TEXT}</div><div class="k4"><p>{_LEGAL}</p></div>""",
}

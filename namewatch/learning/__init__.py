"""Models trained on posts, labelled snippets and subscription lists."""

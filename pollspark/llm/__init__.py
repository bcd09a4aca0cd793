"""Operators that prepare text, web pages, conversations and embeddings for
training language models. Each operator is a function from DataFrame to
DataFrame; ``pollspark.llm.queries`` applies them to a folder of tables."""

"""DataFrame transformations for sentence-level annotation: tags, chunks, trees and hooks."""

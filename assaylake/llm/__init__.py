"""Text preprocessing operators for language model training. Nothing else in the library depends on them."""

from assaylake.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

"""The parcel listing, its subsequent downloads, and the page worklist derived from them."""

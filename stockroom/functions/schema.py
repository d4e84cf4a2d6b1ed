"""Schemas of the feeds and of the stored nested catalog."""

from __future__ import annotations

# The 19 columns a product feed must carry, in feed order.
FEED_COLUMNS = [
    "productCode",
    "summary",
    "description",
    "category",
    "categoryGallery",
    "salePrice",
    "listPrice",
    "inventory",
    "product_global_url",
    "main_sq_gy_800X800",
    "sizes",
    "prod_categ",
    "sap_silhouette",
    "sap_upper",
    "sap_heelType",
    "sap_toeShape",
    "silhouette",
    "materialUpper",
    "materialMain",
]

# Columns that only files of the current layout carry.
NEW_LAYOUT_COLUMNS = ["sap_heelType", "sap_toeShape", "silhouette"]

CATEGORY_COLUMNS = ["code", "name", "super_category"]

# Order in which duplicate feed rows of one key are compared; the smallest wins.
DEDUPE_ORDER = [
    "summary",
    "description",
    "category",
    "categoryGallery",
    "salePrice",
    "listPrice",
    "inventory",
    "product_global_url",
    "main_sq_gy_800X800",
    "sizes",
    "prod_categ",
    "sap_silhouette",
    "sap_upper",
    "sap_heelType",
    "sap_toeShape",
    "silhouette",
    "materialUpper",
    "materialMain",
    "productCode",
]

ATTRIBUTE_TYPE = (
    "struct<key:string,value:struct<text:array<string>,numbers:array<double>,"
    "searchable:boolean,indexable:boolean>>"
)
PRICE_INFO_TYPE = (
    "struct<currencyCode:string,price:double,originalPrice:double,cost:double,"
    "priceEffectiveTime:string,priceExpireTime:string>"
)
RATING_TYPE = "struct<ratingCount:bigint,averageRating:double,ratingHistogram:array<bigint>>"
TTL_TYPE = "struct<seconds:bigint,nanos:bigint>"
FULFILLMENT_TYPE = "struct<type:string,placeIds:array<string>>"
IMAGE_TYPE = "struct<uri:string,height:bigint,width:bigint>"
AUDIENCE_TYPE = "struct<genders:array<string>,ageGroups:array<string>>"
COLOR_INFO_TYPE = "struct<colorFamilies:array<string>,colors:array<string>>"
PROMOTION_TYPE = "struct<promotionId:string>"

# The 32 stored fields, in stored order, with their Spark types.
CATALOG_FIELDS = [
    ("name", "string"),
    ("id", "string"),
    ("type", "string"),
    ("primaryProductId", "string"),
    ("collectionMemberIds", "array<string>"),
    ("gtin", "string"),
    ("categories", "array<string>"),
    ("title", "string"),
    ("brands", "array<string>"),
    ("description", "string"),
    ("languageCode", "string"),
    ("attributes", f"array<{ATTRIBUTE_TYPE}>"),
    ("tags", "array<string>"),
    ("priceInfo", PRICE_INFO_TYPE),
    ("rating", RATING_TYPE),
    ("expireTime", "string"),
    ("ttl", TTL_TYPE),
    ("availableTime", "string"),
    ("availability", "string"),
    ("availableQuantity", "bigint"),
    ("fulfillmentInfo", f"array<{FULFILLMENT_TYPE}>"),
    ("uri", "string"),
    ("images", f"array<{IMAGE_TYPE}>"),
    ("audience", AUDIENCE_TYPE),
    ("colorInfo", COLOR_INFO_TYPE),
    ("sizes", "array<string>"),
    ("materials", "array<string>"),
    ("patterns", "array<string>"),
    ("conditions", "array<string>"),
    ("retrievableFields", "string"),
    ("publishTime", "string"),
    ("promotions", f"array<{PROMOTION_TYPE}>"),
]

CATALOG_COLUMNS = [name for name, _ in CATALOG_FIELDS]
CATALOG_DDL = ", ".join(f"`{name}` {dtype}" for name, dtype in CATALOG_FIELDS)
ARRAY_FIELDS = [name for name, dtype in CATALOG_FIELDS if dtype.startswith("array<")]

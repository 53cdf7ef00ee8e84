-- The recognizer's tag for each project language.
SELECT * FROM (VALUES
    ('en', 'en-US'), ('ja', 'ja-JP'), ('zh', 'cmn-Hans-CN'), ('es', 'es-ES'),
    ('ru', 'ru-RU'), ('de', 'de-DE'), ('fr', 'fr-FR'), ('ko', 'ko-KR')
) AS known (to_lang, language_code)
